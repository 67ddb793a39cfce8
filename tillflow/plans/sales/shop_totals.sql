SELECT shop_id, sum(cost)::DOUBLE AS total_cost, count(*) AS n_sales, count(cost) AS n_costed,
       count(*) - count(transaction_ts) AS n_untimed
FROM (SELECT *, try_cast(total_cost AS DECIMAL(18, 2)) AS cost FROM till_records)
GROUP BY ALL

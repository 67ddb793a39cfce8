SELECT minute_start AS window_start, minute_start + INTERVAL 1 MINUTE AS window_end,
       try_cast(shop_id AS INTEGER) AS shop_id,
       sum(try_cast(total_cost AS DECIMAL(18, 2)))::DOUBLE AS total_cost, count(*) AS n_sales
FROM (SELECT *, date_trunc('minute', transaction_ts) AS minute_start FROM ({{built_sales}}))
GROUP BY ALL

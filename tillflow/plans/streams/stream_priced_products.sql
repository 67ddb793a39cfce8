SELECT date_trunc('hour', transaction_ts) AS window_start, sale.product_id,
       sum(cost)::DOUBLE AS total_cost, count(*) AS n_sales, sum(amount)::BIGINT AS n_items,
       sum(amount) * any_value(unit_price) AS list_cost
FROM ({{topic_sales}}) AS sale LEFT JOIN product_prices USING (product_id)
WHERE transaction_ts IS NOT NULL
GROUP BY ALL

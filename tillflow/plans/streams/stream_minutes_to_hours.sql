SELECT hour_start AS window_start, shop_id, sum(total_cost::DECIMAL(38, 2))::DOUBLE AS total_cost,
       sum(n_sales)::BIGINT AS n_sales, count(*) AS n_minutes, max(n_sales) AS peak_sales
FROM (SELECT *, date_trunc('hour', window_start) AS hour_start FROM ({{stream_update}}))
WHERE hour_start + INTERVAL 65 MINUTE <= (SELECT max(transaction_ts) FROM ({{topic_sales}}))
GROUP BY hour_start, shop_id

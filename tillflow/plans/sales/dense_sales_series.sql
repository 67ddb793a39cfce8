WITH sales AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, transaction_ts) AS window_start
    FROM ({{timed_sales}})
    WHERE shop_id IS NOT NULL
), grid AS (
    SELECT shop_id, event_date + to_minutes(15 * unnest(range(96))) AS window_start
    FROM (SELECT DISTINCT shop_id, event_date FROM sales)
)
SELECT shop_id, window_start, count(record_id) AS n_sales,
       coalesce(sum(cost), 0)::DOUBLE AS total_cost,
       max(max(transaction_ts)) OVER (PARTITION BY shop_id ORDER BY window_start) AS last_sale_at
FROM grid LEFT JOIN sales USING (shop_id, window_start)
GROUP BY shop_id, window_start

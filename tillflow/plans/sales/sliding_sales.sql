SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, shop_id,
       sum(cost)::DOUBLE AS total_cost, count(*) AS n_sales
FROM (
    SELECT shop_id, cost,
           time_bucket(INTERVAL 15 MINUTE, transaction_ts) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM ({{timed_sales}})
)
GROUP BY ALL

SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, shop_id,
       sum(cost)::DOUBLE AS total_cost, count(*) AS n_sales
FROM (SELECT *, minute_start - to_minutes(unnest(range(5))) AS window_start FROM ({{daily_batches}}))
WHERE transaction_ts IS NOT NULL
  AND (late_limit IS NULL OR window_start + INTERVAL 5 MINUTE > late_limit)
GROUP BY ALL

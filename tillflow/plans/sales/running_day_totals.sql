SELECT shop_id, minute_start AS window_start, count(*) AS n_sales, sum(cost)::DOUBLE AS total_cost,
       (sum(count(*)) OVER today)::BIGINT AS day_sales,
       (sum(sum(cost)) OVER today)::DOUBLE AS day_cost
FROM ({{timed_sales}})
GROUP BY shop_id, event_date, minute_start
WINDOW today AS (PARTITION BY shop_id, event_date ORDER BY minute_start)

SELECT minute_start AS window_start, shop_id,
       count(*) FILTER (received_at < minute_end) AS n_on_time,
       count(*) FILTER (received_at >= minute_end AND received_at < grace_end) AS n_grace,
       count(*) FILTER (received_at >= grace_end) AS n_after,
       (sum(cost) FILTER (received_at < minute_end))::DOUBLE AS first_cost,
       sum(cost)::DOUBLE AS final_cost, max(received_at) AS settled_at
FROM (
    SELECT *, minute_start + INTERVAL 1 MINUTE AS minute_end, minute_start + INTERVAL 6 MINUTE AS grace_end
    FROM ({{timed_sales}})
)
GROUP BY minute_start, shop_id
HAVING n_grace + n_after > 0

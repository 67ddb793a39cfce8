SELECT hour_start AS window_start, shop_id, sum(cost)::DOUBLE AS total_cost, count(*) AS n_sales,
       count(DISTINCT received_at::DATE) AS n_loads, max(received_at::DATE) AS last_load
FROM (SELECT DISTINCT * FROM ({{timed_sales}}))
GROUP BY ALL

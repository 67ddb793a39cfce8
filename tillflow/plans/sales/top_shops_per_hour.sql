SELECT hour_start AS window_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY sum(cost) DESC, shop_id))::INTEGER AS place,
       shop_id, sum(cost)::DOUBLE AS total_cost, count(*) AS n_sales,
       sum(cost)::DOUBLE / nullif(sum(sum(cost)) OVER (PARTITION BY hour_start), 0)::DOUBLE AS cost_share
FROM ({{timed_sales}})
WHERE shop_id IS NOT NULL
GROUP BY hour_start, shop_id
HAVING count(cost) > 0
QUALIFY place <= 5

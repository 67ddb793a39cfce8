SELECT hour_start AS window_start, hour_start + INTERVAL 1 HOUR AS window_end, shop_id, product_id,
       sum(cost)::DOUBLE AS total_cost, count(*) AS n_sales, sum(amount)::BIGINT AS n_items
FROM ({{timed_sales}})
GROUP BY ALL

SELECT event_date, shop_id,
       (row_number() OVER (PARTITION BY event_date, shop_id ORDER BY sum(cost) DESC, product_id))::INTEGER
           AS place,
       product_id, sum(cost)::DOUBLE AS total_cost, count(*) AS n_sales
FROM ({{timed_sales}})
WHERE shop_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY event_date, shop_id, product_id
HAVING count(cost) > 0
QUALIFY place <= 3

-- Even steps scale the cells of each product, odd steps those of each shop.
WITH RECURSIVE cells AS (
    SELECT 0 AS step, shop_id, product_id, count(record_id) AS n_sold, weight AS expected
    FROM shop_product_weights LEFT JOIN till_records USING (shop_id, product_id)
    WHERE weight > 0 AND isfinite(weight)
    GROUP BY shop_id, product_id, weight
    UNION ALL
    SELECT step + 1, shop_id, product_id, n_sold,
           coalesce(expected * sum(n_sold) OVER margin / nullif(sum(expected) OVER margin, 0), 0)
    FROM cells
    WHERE step < 20
    WINDOW margin AS (PARTITION BY CASE WHEN step % 2 = 0 THEN product_id ELSE shop_id END)
)
SELECT shop_id, product_id, expected AS expected_sales,
       expected / nullif(sum(n_sold) OVER (PARTITION BY shop_id), 0) AS new_weight
FROM cells
WHERE step = 20

WITH records AS (
    SELECT DISTINCT * FROM till_records
    WHERE shop_id IS NOT NULL AND product_id IS NOT NULL AND amount > 0
), counts AS (
    SELECT 'product' AS kind, shop_id, product_id AS choice, count(*) AS n_sales
    FROM records GROUP BY shop_id, product_id
    UNION ALL
    SELECT 'shop', NULL, shop_id, count(*) FROM records GROUP BY shop_id
    UNION ALL
    SELECT 'amount', NULL, amount, count(*) FROM records GROUP BY amount
)
SELECT *, n_sales / sum(n_sales) OVER (PARTITION BY kind, shop_id) AS weight,
       sum(n_sales) OVER (PARTITION BY kind, shop_id ORDER BY choice)
           / sum(n_sales) OVER (PARTITION BY kind, shop_id) AS running_weight
FROM counts

WITH sold AS (
    SELECT shop_id, product_id, count(*) AS n_sold
    FROM till_records
    WHERE shop_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
), shops AS (
    SELECT shop_id, sum(n_sold)::BIGINT AS n_sales FROM sold GROUP BY ALL
)
SELECT shop_id, n_sales,
       CASE WHEN count(weight) > 0
            THEN sum(abs(coalesce(n_sold, 0) / n_sales - coalesce(weight, 0))) / 2 END AS drift,
       coalesce(sum(n_sold) FILTER (weight IS NULL OR weight <= 0), 0)::BIGINT AS n_unplanned,
       count(*) FILTER (weight > 0 AND n_sold IS NULL) AS n_unsold
FROM (SELECT * FROM sold FULL JOIN shop_product_weights USING (shop_id, product_id))
JOIN shops USING (shop_id)
GROUP BY shop_id, n_sales

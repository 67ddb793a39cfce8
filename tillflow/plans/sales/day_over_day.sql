WITH sold AS (
    SELECT shop_id, hour_start AS window_start, count(*) AS n, sum(cost) AS cost
    FROM ({{timed_sales}})
    WHERE shop_id IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT * REPLACE (window_start + INTERVAL 24 HOUR AS window_start) FROM sold
)
SELECT shop_id, window_start, coalesce(sold.n, 0) AS n_sales, coalesce(earlier.n, 0) AS prior_sales,
       coalesce(sold.cost, 0)::DOUBLE AS total_cost, coalesce(earlier.cost, 0)::DOUBLE AS prior_cost,
       CASE WHEN earlier.cost > 0
            THEN (coalesce(sold.cost, 0) - earlier.cost)::DOUBLE / earlier.cost::DOUBLE END AS cost_change
FROM sold FULL JOIN earlier USING (shop_id, window_start)
WHERE window_start <= (SELECT max(window_start) FROM sold)

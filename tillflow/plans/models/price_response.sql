WITH records AS (
    SELECT DISTINCT record_id, product_id, event_date,
           (cost::DECIMAL(38, 2) * 100)::BIGINT // amount AS price
    FROM ({{timed_sales}})
    WHERE product_id IS NOT NULL AND amount > 0
), observations AS (
    SELECT product_id, count(*) AS n_sold, quantile_disc(price, 0.5) AS day_price,
           count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS day_share
    FROM records
    WHERE price > 0
    GROUP BY product_id, event_date
)
SELECT product_id, count(*) AS n_days, sum(n_sold)::BIGINT AS n_sales,
       regr_slope(ln(day_share), ln(day_price)) AS elasticity
FROM observations
GROUP BY product_id
HAVING n_days >= 3 AND count(DISTINCT day_price) >= 2

WITH centred AS (
    SELECT *, median(n_sales) OVER (PARTITION BY shop_id, hour(window_start)) AS usual_sales
    FROM ({{calendar_counts}})
)
SELECT *, median(abs(n_sales - usual_sales)) OVER (PARTITION BY shop_id, hour(window_start)) AS spread,
       CASE WHEN n_sales > usual_sales THEN 'high' ELSE 'low' END AS direction
FROM centred
QUALIFY abs(n_sales - usual_sales) > 5 * greatest(spread, 1)

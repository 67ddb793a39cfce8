SELECT shop_id, window_start, n_sales,
       list_reduce(history, lambda past, latest: 0.25 * latest + 0.75 * past) AS smoothed
FROM (
    SELECT *, list(n_sales::DOUBLE) OVER (PARTITION BY shop_id ORDER BY window_start) AS history
    FROM ({{calendar_counts}})
)

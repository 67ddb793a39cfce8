WITH trials AS (
    SELECT *, minute_end <= high_water - to_minutes(limit_minutes) AS dropped
    FROM (SELECT *, unnest([0, 1, 5, 15, 60, 360, 1440]) AS limit_minutes FROM ({{five_second_batches}}))
)
SELECT limit_minutes, count(transaction_ts) AS n_sales, count(*) FILTER (dropped) AS n_dropped,
       coalesce(sum(try_cast(total_cost AS DECIMAL(18, 2))) FILTER (dropped), 0)::DOUBLE AS dropped_cost,
       count(DISTINCT (minute_end, shop_id)) FILTER (dropped) AS n_windows_hit
FROM trials
GROUP BY ALL

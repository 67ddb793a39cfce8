-- Each shop's number of sales in every hour of every date on which anything arrived.
WITH sold AS (
    SELECT shop_id, hour_start AS window_start, count(*) AS n_sales
    FROM ({{timed_sales}})
    WHERE shop_id IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT arrival_date + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT received_at::DATE AS arrival_date FROM till_records)
), grid AS (
    SELECT shop_id, unnest((SELECT list(hour_start) FROM calendar)) AS window_start
    FROM (SELECT DISTINCT shop_id FROM sold)
)
SELECT shop_id, window_start, coalesce(n_sales, 0) AS n_sales
FROM grid LEFT JOIN sold USING (shop_id, window_start)

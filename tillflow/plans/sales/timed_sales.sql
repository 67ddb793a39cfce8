-- The till records that have an event time, with their cost in cents and their windows.
SELECT *, try_cast(total_cost AS DECIMAL(18, 2)) AS cost,
       date_trunc('minute', transaction_ts) AS minute_start,
       date_trunc('hour', transaction_ts) AS hour_start,
       transaction_ts::DATE AS event_date
FROM till_records
WHERE transaction_ts IS NOT NULL

-- The send lines of the senders' log with their values, and the cost in cents as cost.
SELECT line_id, sender_id, logged_at,
       try_strptime(part[1], '%Y-%m-%d %H:%M:%S.%g') AS transaction_ts,
       try_cast(part[2] AS INTEGER) AS shop_id,
       try_cast(part[3] AS INTEGER) AS product_id,
       try_cast(part[4] AS INTEGER) AS amount,
       try_cast(part[5] AS DECIMAL(18, 2)) AS cost
FROM (
    SELECT *, string_split(regexp_extract(log_line, '\(([^(]*)\)$', 1), ',') AS part
    FROM sender_log
    WHERE regexp_full_match(log_line, 'INFO \[[^\]]+\] sent Sale\('
        || '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}(,-?\d{1,9}){3},-?\d+\.\d+\)')
)
WHERE transaction_ts IS NOT NULL

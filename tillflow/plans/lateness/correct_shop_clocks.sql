WITH records AS (
    SELECT DISTINCT record_id, shop_id, received_at, transaction_ts FROM till_records
), days AS (
    SELECT shop_id, count(*) AS n,
           max(floor((epoch_us(transaction_ts) - epoch_us(received_at))::DECIMAL(30, 0) * 0.001))::BIGINT AS lead
    FROM records WHERE transaction_ts IS NOT NULL
    GROUP BY shop_id, received_at::DATE
), errors AS (
    SELECT shop_id, list_sort(list(lead))[count(*) // 2 + 1] AS error
    FROM days GROUP BY shop_id
    HAVING sum(n) >= 20 AND abs(error) >= 60000
)
SELECT record_id, shop_id, coalesce(error, 0) AS clock_error_ms,
       transaction_ts - to_microseconds(clock_error_ms * 1000) AS corrected_ts,
       date_trunc('minute', corrected_ts) IS DISTINCT FROM date_trunc('minute', transaction_ts) AS moved
FROM records LEFT JOIN errors USING (shop_id)

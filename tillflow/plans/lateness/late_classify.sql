SELECT record_id, batch_start, high_water - INTERVAL 5 MINUTE AS late_limit,
       CASE WHEN transaction_ts IS NULL THEN 'no_time'
            WHEN minute_end <= late_limit THEN 'dropped'
            WHEN transaction_ts < late_limit THEN 'late_kept'
            ELSE 'on_time' END AS status
FROM ({{five_second_batches}})

SELECT tick_id, unnest(generate_series(1, slots))::INTEGER AS slot, is_late, event_ts,
       strftime(event_ts, '%Y-%m-%d %H:%M:%S.%g') AS time_text
FROM (
    SELECT tick_id,
           CASE WHEN test_mode IS NOT TRUE THEN 10
                WHEN tick_no % 42 = 0 THEN 1
                WHEN tick_no % 6 = 0 THEN 2
                ELSE 0 END AS slots,
           slots = 1 AS is_late,
           CASE WHEN is_late THEN tick_at - INTERVAL 5 MINUTE ELSE tick_at END AS event_ts
    FROM feed_ticks
)

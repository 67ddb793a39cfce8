WITH unread AS (
    SELECT *, max(msg_offset) FILTER (msg_ts < TIMESTAMP '2024-10-24 12:00:00')
              OVER (PARTITION BY partition_id) AS start_after
    FROM ({{topic_sales}})
    QUALIFY start_after IS NULL OR msg_offset > start_after
)
SELECT {{minute_totals}}
FROM unread
WHERE transaction_ts IS NOT NULL
GROUP BY ALL

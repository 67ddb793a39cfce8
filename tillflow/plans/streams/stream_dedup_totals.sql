SELECT {{minute_totals}}
FROM (
    SELECT DISTINCT msg_value, minute_start, shop_id, cost
    FROM ({{daily_batches}})
    WHERE transaction_ts IS NOT NULL AND (late_limit IS NULL OR transaction_ts > late_limit)
)
GROUP BY ALL

WITH arrived AS (
    SELECT * REPLACE (
        CASE WHEN transaction_ts <= msg_ts + INTERVAL 5 MINUTE THEN transaction_ts END AS transaction_ts
    )
    FROM ({{topic_sales}})
)
SELECT {{minute_totals}}
FROM ({{judged_by_date}})
WHERE kept
GROUP BY ALL

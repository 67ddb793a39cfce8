SELECT {{minute_totals}}, count(*) FILTER (msg_ts < TIMESTAMP '2024-10-25 00:00:00') AS n_before_stop
FROM ({{topic_sales}})
WHERE transaction_ts IS NOT NULL
GROUP BY ALL

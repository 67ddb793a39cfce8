SELECT {{minute_totals}}
FROM ({{topic_sales}})
WHERE transaction_ts IS NOT NULL
GROUP BY ALL

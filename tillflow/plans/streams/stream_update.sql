SELECT {{minute_totals}}
FROM ({{daily_batches}})
WHERE kept
GROUP BY ALL

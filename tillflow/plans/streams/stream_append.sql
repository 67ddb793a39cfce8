SELECT * FROM ({{stream_update}})
WHERE window_end <= (SELECT max(transaction_ts) - INTERVAL 5 MINUTE FROM ({{topic_sales}}))

SELECT partition_id, msg_offset, msg_ts,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(doc, '$.transactionTimestamp'), 'NULL') = 'NULL' THEN 'missing_time'
            ELSE 'bad_time' END AS reason,
       coalesce(octet_length(msg_value), 0) AS n_bytes
FROM ({{topic_sales}})
WHERE transaction_ts IS NULL

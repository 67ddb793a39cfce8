SELECT member.key AS member_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_kind,
       count(*) AS n_messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
       member.key IN ('transactionTimestamp', 'shopId', 'productId', 'amount', 'totalCost') AS in_schema
FROM (SELECT * FROM ({{topic_documents}}) WHERE json_type(doc) = 'OBJECT') AS message,
     LATERAL json_each(message.doc) AS member
GROUP BY ALL

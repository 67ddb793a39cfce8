-- A select list: the five values of the sale in the JSON document doc.
CASE
    WHEN json_type(doc, '$.transactionTimestamp') IN ('BIGINT', 'UBIGINT')
         AND try_cast(doc ->> '$.transactionTimestamp' AS BIGINT) BETWEEN -62135596800 AND 253402300799
        THEN try(make_timestamp(try_cast(doc ->> '$.transactionTimestamp' AS BIGINT) * 1000000))
    WHEN regexp_full_match(doc ->> '$.transactionTimestamp',
                           '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d\.\d{3}|T\d\d:\d\d:\d\d\.\d{3}Z)')
        THEN try_strptime(doc ->> '$.transactionTimestamp',
                          ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S.%gZ'])
END AS transaction_ts,
CASE WHEN json_type(doc, '$.shopId') IN ('BIGINT', 'UBIGINT')
     THEN try_cast(doc ->> '$.shopId' AS INTEGER) END AS shop_id,
CASE WHEN json_type(doc, '$.productId') IN ('BIGINT', 'UBIGINT')
     THEN try_cast(doc ->> '$.productId' AS INTEGER) END AS product_id,
CASE WHEN json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT')
     THEN try_cast(doc ->> '$.amount' AS INTEGER) END AS amount,
CASE WHEN json_type(doc, '$.totalCost') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN try_cast(doc ->> '$.totalCost' AS DOUBLE) END AS total_cost

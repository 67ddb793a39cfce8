WITH fields AS (
    SELECT msg_ts::DATE AS arrival_date, doc,
           unnest(['transactionTimestamp', 'shopId', 'productId', 'amount', 'totalCost']) AS field_name,
           unnest([transaction_ts IS NOT NULL, shop_id IS NOT NULL, product_id IS NOT NULL,
                   amount IS NOT NULL, total_cost IS NOT NULL]) AS ok
    FROM ({{topic_sales}})
    WHERE json_type(doc) = 'OBJECT'
)
SELECT arrival_date, field_name,
       count(*) FILTER (ok) AS n_ok,
       count(*) FILTER (kind IS NULL) AS n_absent,
       count(*) FILTER (kind = 'NULL') AS n_null,
       count(*) FILTER (NOT ok AND kind <> 'NULL') AS n_wrong
FROM (SELECT *, json_type(doc, '$.' || field_name) AS kind FROM fields)
GROUP BY ALL

WITH rejected AS (
    SELECT partition_id, msg_offset,
           CASE json_type(doc) WHEN 'ARRAY' THEN json_extract(doc, '$[*]') ELSE [doc::JSON] END AS items
    FROM ({{topic_sales}})
    WHERE transaction_ts IS NULL
), items AS (
    SELECT partition_id, msg_offset, generate_subscripts(items, 1)::INTEGER AS item_no,
           unnest(items)::VARCHAR AS item
    FROM rejected
), renamed AS (
    SELECT *, list_reduce(
        [item, 'transactionTimestamp', 'shopId', 'productId', 'amount', 'totalCost'],
        lambda body, member: regexp_replace(body, '"' || member || '"', '"' || member || '"', 'gi')
    ) AS doc
    FROM items
)
SELECT partition_id, msg_offset, item_no, {{sale_values}}
FROM renamed
WHERE transaction_ts IS NOT NULL

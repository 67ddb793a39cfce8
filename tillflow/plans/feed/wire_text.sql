-- An expression: the five sale columns as message text.
concat_ws(chr(10), '{',
    '  "transactionTimestamp" : ' || coalesce(strftime(transaction_ts, '"%Y-%m-%d %H:%M:%S.%g"'), 'null') || ',',
    '  "shopId" : ' || coalesce(shop_id::VARCHAR, 'null') || ',',
    '  "productId" : ' || coalesce(product_id::VARCHAR, 'null') || ',',
    '  "amount" : ' || coalesce(amount::VARCHAR, 'null') || ',',
    '  "totalCost" : ' || {{cost_text}},
'}')

SELECT draft_id, 'shops_records' AS topic,
       strftime(transaction_ts, '%Y-%m-%d %H:%M:%S.%g') AS time_text,
       shop_id, product_id, amount, if(isfinite(total_cost), total_cost, NULL) AS total_cost,
       {{wire_text}} AS msg_value
FROM ({{built_sales}})

SELECT partition_id, msg_offset, transaction_ts, shop_id, product_id, amount, total_cost
FROM ({{topic_sales}})

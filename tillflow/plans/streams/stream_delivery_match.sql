SELECT line_id, partition_id, msg_offset, shop_id,
       (epoch_us(msg_ts) - epoch_us(logged_at)) // 1000 AS transit_ms
FROM ({{logged_sales}}) AS logged
JOIN ({{topic_sales}}) AS received USING (transaction_ts, shop_id, product_id, amount)
WHERE msg_ts BETWEEN logged_at AND logged_at + INTERVAL 5 MINUTE

SELECT record_id, shop_id, transaction_ts,
       minute_start AS window_start, minute_start + INTERVAL 1 MINUTE AS window_end
FROM ({{timed_sales}})

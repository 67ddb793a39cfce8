SELECT partition_id, msg_offset,
       first_value(partition_id) OVER copies AS first_partition_id,
       first_value(msg_offset) OVER copies AS first_offset,
       row_number() OVER copies AS copy_no,
       (epoch_us(msg_ts) - epoch_us(first_value(msg_ts) OVER copies)) // 1000 AS gap_ms
FROM shop_messages
WHERE topic = 'shops_records' AND octet_length(msg_value) > 0
WINDOW copies AS (PARTITION BY msg_value ORDER BY msg_ts, partition_id, msg_offset)
QUALIFY copy_no > 1

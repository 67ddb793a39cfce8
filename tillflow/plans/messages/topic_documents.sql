-- The messages of the sales topic; doc is the value if that is UTF-8 text of valid JSON.
SELECT partition_id, msg_offset, msg_ts, msg_value,
       CASE WHEN json_valid(try(decode(msg_value))) THEN try(decode(msg_value)) END AS doc
FROM shop_messages
WHERE topic = 'shops_records'

SELECT record_id, 'shops_records' AS topic, {{wire_text}} AS msg_value
FROM till_records

SELECT topic, partition_id,
       lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER in_order - 1 AS n_missing,
       lag(msg_ts) OVER in_order AS before_ts,
       msg_ts AS after_ts
FROM shop_messages
WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY n_missing > 0

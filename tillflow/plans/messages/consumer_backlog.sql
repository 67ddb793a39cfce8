WITH ranked AS (
    SELECT partition_id, epoch_us(msg_ts) AS arrived, floor(arrived / 5000000)::BIGINT + 1 AS ready,
           row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) AS place,
           unnest([1, 2, 5, 10, 100]) AS batch_limit
    FROM shop_messages WHERE topic = 'shops_records'
), scheduled AS (
    SELECT *, floor((place + max(batch_limit * ready - place)
               OVER (PARTITION BY batch_limit, partition_id ORDER BY place)) / batch_limit)::BIGINT AS taken
    FROM ranked
), events AS (
    SELECT batch_limit, partition_id, ready AS batch, 1 AS change, NULL AS wait FROM scheduled
    UNION ALL SELECT batch_limit, partition_id, taken, -1, (taken * 5000000 - arrived) // 1000 FROM scheduled
)
SELECT batch_limit, partition_id, count(wait) AS n_messages, max(backlog)::BIGINT AS peak_backlog,
       max(wait) AS max_wait_ms, count(*) FILTER (wait > 300000) AS n_over_limit,
       make_timestamp(max(batch) * 5000000) AS drained_at
FROM (SELECT *, sum(change) OVER (PARTITION BY batch_limit, partition_id ORDER BY batch) AS backlog FROM events)
GROUP BY ALL

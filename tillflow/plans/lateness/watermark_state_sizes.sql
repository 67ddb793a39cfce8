WITH batched AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, received_at) AS batch_start FROM till_records
), clocks AS (
    SELECT batch_start,
           max(max(transaction_ts)) OVER (
               ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS clock
    FROM batched
    GROUP BY batch_start
), windows AS (
    SELECT unnest([0, 1, 5, 15, 60, 360, 1440]) AS limit_minutes, first_batch,
           minute_start + to_minutes(1 + limit_minutes) AS closes_at
    FROM (
        SELECT date_trunc('minute', transaction_ts) AS minute_start, min(batch_start) AS first_batch
        FROM batched
        WHERE transaction_ts IS NOT NULL
        GROUP BY minute_start, shop_id
    )
), held AS (
    SELECT limit_minutes, batch_start, count(*) AS n_open,
           count(*) FILTER (first_batch = batch_start) AS n_new
    FROM clocks
    JOIN windows ON first_batch <= batch_start AND closes_at > coalesce(clock, '-infinity')
    GROUP BY ALL
)
SELECT limit_minutes, sum(n_new)::BIGINT AS n_windows, max(n_open) AS peak_open,
       first(batch_start ORDER BY n_open DESC, batch_start) AS peak_at
FROM held
GROUP BY ALL

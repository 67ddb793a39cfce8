WITH batched AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, received_at) AS batch_start FROM till_records
), marks AS (
    SELECT batch_start,
           max(max({'at': transaction_ts, 'known': shop_id IS NOT NULL, 'shop_id': shop_id})
               FILTER (transaction_ts IS NOT NULL)) OVER earlier AS leader,
           max(max(least(transaction_ts, received_at))
               FILTER (transaction_ts IS NOT NULL)) OVER earlier AS honest
    FROM batched
    GROUP BY batch_start
    WINDOW earlier AS (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
)
SELECT leader.shop_id AS shop_id, count(*) AS n_dropped,
       coalesce(sum(try_cast(total_cost AS DECIMAL(18, 2))), 0)::DOUBLE AS dropped_cost,
       max((epoch_us(leader.at) - epoch_us(honest)) // 1000) AS max_lead_ms,
       min(batch_start) AS first_batch, max(batch_start) AS last_batch
FROM batched JOIN marks USING (batch_start)
WHERE date_trunc('minute', transaction_ts) + INTERVAL 6 MINUTE <= leader.at
  AND date_trunc('minute', transaction_ts) + INTERVAL 6 MINUTE > honest
GROUP BY leader.shop_id

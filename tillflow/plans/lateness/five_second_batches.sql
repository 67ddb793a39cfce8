-- Till records with their batch and the greatest event time two or more batches earlier.
WITH batched AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, received_at) AS batch_start,
           date_trunc('minute', transaction_ts) + INTERVAL 1 MINUTE AS minute_end
    FROM till_records
), marks AS (
    SELECT batch_start, max(max(transaction_ts)) OVER (
               ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS high_water
    FROM batched
    GROUP BY batch_start
)
SELECT * FROM batched JOIN marks USING (batch_start)

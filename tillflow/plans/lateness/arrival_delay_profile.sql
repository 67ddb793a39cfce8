WITH ranked AS (
    SELECT *, 100 * row_number() OVER (PARTITION BY shop_id ORDER BY delay)
              // count(*) OVER (PARTITION BY shop_id) AS covered
    FROM (
        SELECT shop_id, epoch_us(received_at) - epoch_us(transaction_ts) AS micros,
               micros // 1000 - (micros % 1000 < 0)::INTEGER AS delay
        FROM ({{timed_sales}})
    )
)
SELECT shop_id, count(*) AS n_sales, count(*) FILTER (delay < 0) AS n_ahead,
       count(*) FILTER (delay > 300000) AS n_over_limit, min(delay) AS min_ms,
       min(delay) FILTER (covered >= 50) AS p50_ms,
       min(delay) FILTER (covered >= 95) AS p95_ms,
       min(delay) FILTER (covered >= 99) AS p99_ms,
       max(delay) AS max_ms
FROM ranked
GROUP BY ALL

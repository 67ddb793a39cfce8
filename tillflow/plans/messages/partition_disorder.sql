WITH lags AS (
    SELECT partition_id, msg_ts::DATE AS arrival_date,
           (epoch_us(max(transaction_ts) OVER (PARTITION BY partition_id ORDER BY msg_offset))
            - epoch_us(transaction_ts)) // 1000 AS lag_ms
    FROM ({{topic_sales}})
    WHERE transaction_ts IS NOT NULL
)
SELECT partition_id, arrival_date, count(*) AS n_records,
       count(*) FILTER (lag_ms > 0) AS n_behind,
       count(*) FILTER (lag_ms > 300000) AS n_over_limit,
       max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY ALL

WITH arrived AS (
    SELECT msg_ts::DATE AS batch_date, true AS from_topic, transaction_ts, minute_start, shop_id, cost
    FROM ({{topic_sales}})
    UNION ALL
    SELECT received_at::DATE, false, transaction_ts, date_trunc('minute', transaction_ts), shop_id,
           try_cast(total_cost AS DECIMAL(18, 2))
    FROM till_records
), marks AS (
    SELECT batch_date,
           max(max(transaction_ts) FILTER (from_topic)) OVER earlier AS topic_mark,
           max(max(transaction_ts) FILTER (NOT from_topic)) OVER earlier AS till_mark
    FROM arrived
    GROUP BY batch_date
    WINDOW earlier AS (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
)
SELECT {{minute_totals}}, count(*) FILTER (from_topic) AS n_from_topic
FROM arrived JOIN marks USING (batch_date)
WHERE transaction_ts IS NOT NULL
  AND (topic_mark IS NULL OR till_mark IS NULL
       OR minute_start + INTERVAL 6 MINUTE > least(topic_mark, till_mark))
GROUP BY ALL

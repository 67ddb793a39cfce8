-- The rows of the relation "arrived" in batches by arrival date, judged by the five-minute limit.
SELECT *, transaction_ts IS NOT NULL
          AND (late_limit IS NULL OR minute_start + INTERVAL 1 MINUTE > late_limit) AS kept
FROM arrived
JOIN (
    SELECT batch_date, max(max(transaction_ts)) OVER (
               ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
           ) - INTERVAL 5 MINUTE AS late_limit
    FROM (SELECT msg_ts::DATE AS batch_date, transaction_ts FROM arrived)
    GROUP BY batch_date
) ON msg_ts::DATE = batch_date

SELECT batch_date, late_limit, count(*) AS n_messages,
       count(*) - count(transaction_ts) AS n_rejected,
       count(transaction_ts) FILTER (NOT kept) AS n_dropped,
       count(*) FILTER (kept) AS n_counted,
       coalesce(sum(cost) FILTER (transaction_ts IS NOT NULL AND NOT kept), 0)::DOUBLE AS dropped_cost
FROM ({{daily_batches}})
GROUP BY ALL

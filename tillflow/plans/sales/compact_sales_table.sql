SELECT transaction_ts::DATE AS event_date, count(DISTINCT received_at::DATE) AS n_loads,
       sum(copies)::BIGINT AS n_before, count(*) AS n_after,
       sum(try_cast(total_cost AS DECIMAL(18, 2)))::DOUBLE AS total_cost
FROM (SELECT *, count(*) AS copies FROM till_records GROUP BY ALL)
GROUP BY ALL

SELECT minute_start AS window_start, shop_id,
       CASE WHEN bool_or(kept) THEN 'update' ELSE 'insert' END AS repair_kind,
       count(*) FILTER (NOT kept) AS n_added, sum(cost)::DOUBLE AS total_cost, count(*) AS n_sales
FROM ({{daily_batches}})
WHERE transaction_ts IS NOT NULL
GROUP BY minute_start, shop_id
HAVING n_added > 0

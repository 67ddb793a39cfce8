SELECT batch_date, minute_start AS window_start, shop_id,
       (row_number() OVER so_far)::INTEGER AS revision,
       (sum(sum(cost)) OVER so_far)::DOUBLE AS total_cost,
       (sum(count(*)) OVER so_far)::BIGINT AS n_sales
FROM ({{daily_batches}})
WHERE kept
GROUP BY batch_date, minute_start, shop_id
WINDOW so_far AS (PARTITION BY minute_start, shop_id ORDER BY batch_date)

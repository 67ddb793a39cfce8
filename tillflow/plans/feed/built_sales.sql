-- The drafts that yield a sale, with its cost and event time.
SELECT *, unit_price * amount AS total_cost,
       CASE WHEN is_late THEN drafted_at - INTERVAL 5 MINUTE ELSE drafted_at END AS transaction_ts
FROM ({{drawn_drafts}}) JOIN product_prices USING (product_id)
WHERE amount IS NOT NULL

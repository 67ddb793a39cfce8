WITH marked AS (
    SELECT *, transaction_ts > lag(transaction_ts) OVER (PARTITION BY shop_id ORDER BY transaction_ts)
              + INTERVAL 15 MINUTE AS opens
    FROM ({{timed_sales}})
    WHERE shop_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY shop_id ORDER BY transaction_ts) AS session_no
    FROM marked
)
SELECT shop_id, min(transaction_ts) AS first_sale_at, max(transaction_ts) AS last_sale_at,
       sum(cost)::DOUBLE AS total_cost, count(*) AS n_sales
FROM numbered
GROUP BY shop_id, session_no

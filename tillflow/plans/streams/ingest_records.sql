SELECT msg_ts::DATE AS arrival_date,
       CASE WHEN timed THEN 'stored' ELSE 'quarantined' END AS destination,
       transaction_ts::DATE AS event_date, count(*) AS n_messages,
       count(*) FILTER (
           timed AND (shop_id IS NULL OR product_id IS NULL OR amount IS NULL OR total_cost IS NULL)
       ) AS n_incomplete,
       (sum(cost) FILTER (timed))::DOUBLE AS total_cost
FROM (SELECT *, transaction_ts IS NOT NULL AS timed FROM ({{topic_sales}}))
GROUP BY ALL

WITH grains AS (
    SELECT unnest(['minute', 'hour', 'day']) AS grain, * FROM ({{timed_sales}})
), members AS (
    SELECT 'shop' AS group_kind, * FROM grains
    UNION ALL
    SELECT 'chain', * REPLACE (NULL AS shop_id) FROM grains
)
SELECT grain, group_kind, date_trunc(grain, transaction_ts) AS window_start, shop_id,
       sum(cost)::DOUBLE AS total_cost, count(*) AS n_sales,
       sum(cost)::DOUBLE / count(cost) AS mean_cost
FROM members
GROUP BY ALL

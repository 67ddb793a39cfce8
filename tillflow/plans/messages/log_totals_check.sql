WITH logged AS (
    SELECT date_trunc('minute', transaction_ts) AS minute_start, shop_id, count(*) AS n, sum(cost) AS cost
    FROM ({{logged_sales}})
    GROUP BY ALL
), counted AS (
    SELECT minute_start, shop_id, count(*) AS n, sum(cost) AS cost
    FROM ({{topic_sales}})
    WHERE transaction_ts IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(l.minute_start, c.minute_start) AS window_start,
       coalesce(l.shop_id, c.shop_id) AS shop_id,
       coalesce(l.n, 0) AS n_logged, coalesce(c.n, 0) AS n_counted,
       coalesce(l.cost, 0)::DOUBLE AS logged_cost, coalesce(c.cost, 0)::DOUBLE AS counted_cost
FROM logged AS l
FULL JOIN counted AS c ON l.minute_start = c.minute_start AND l.shop_id IS NOT DISTINCT FROM c.shop_id
WHERE n_logged <> n_counted OR logged_cost <> counted_cost

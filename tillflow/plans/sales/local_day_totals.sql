WITH zoned AS (
    SELECT sale.*, coalesce(shop.time_zone, 'UTC') AS zone_used
    FROM ({{timed_sales}}) AS sale
    LEFT JOIN (SELECT * FROM shop_weights WHERE time_zone IN (SELECT name FROM pg_timezone_names()))
        AS shop USING (shop_id)
)
SELECT shop_id, timezone(zone_used, timezone('UTC', transaction_ts))::DATE AS local_date, zone_used,
       sum(cost)::DOUBLE AS total_cost, count(*) AS n_sales
FROM zoned
GROUP BY ALL

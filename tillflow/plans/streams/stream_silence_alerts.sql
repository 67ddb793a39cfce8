SELECT shop_id, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY shop_id ORDER BY received_at) AS resumed_at
FROM till_records
WHERE shop_id IS NOT NULL
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 30 MINUTE

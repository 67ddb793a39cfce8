WITH spans AS (
    SELECT shop_id, event_date, transaction_ts AS peak_start, count(*) OVER span AS n_sales,
           (sum(cost) OVER span)::DOUBLE AS total_cost
    FROM ({{timed_sales}})
    WHERE shop_id IS NOT NULL
    WINDOW span AS (PARTITION BY shop_id ORDER BY epoch_us(transaction_ts)
                    RANGE BETWEEN CURRENT ROW AND 299999999 FOLLOWING)
)
SELECT * FROM spans
QUALIFY row_number() OVER (PARTITION BY shop_id, event_date ORDER BY n_sales DESC, peak_start) = 1

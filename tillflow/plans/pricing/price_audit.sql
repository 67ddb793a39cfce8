WITH changes AS (
    SELECT * FROM price_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, effective_at ORDER BY change_id DESC) = 1
), priced AS (
    SELECT DISTINCT record_id, sale.product_id, amount, cost,
           CASE WHEN change_id IS NULL THEN listed.unit_price ELSE changes.unit_price END AS unit_price
    FROM ({{timed_sales}}) AS sale
    ASOF LEFT JOIN changes ON sale.product_id = changes.product_id AND transaction_ts >= effective_at
    LEFT JOIN product_prices AS listed ON sale.product_id = listed.product_id
    WHERE sale.product_id IS NOT NULL AND amount IS NOT NULL
)
SELECT record_id, product_id, unit_price,
       try_cast(unit_price * amount AS DECIMAL(18, 2))::DOUBLE AS expected_cost,
       cost::DOUBLE AS recorded_cost,
       CASE WHEN expected_cost IS NULL THEN 'no_price'
            WHEN recorded_cost IS NULL THEN 'no_cost'
            WHEN recorded_cost > expected_cost THEN 'over'
            WHEN recorded_cost < expected_cost THEN 'under' END AS finding
FROM priced
WHERE finding IS NOT NULL

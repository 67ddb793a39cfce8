WITH winners AS (
    SELECT * FROM price_changes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY effective_at DESC, change_id DESC) = 1
)
SELECT product_id, coalesce(winners.unit_price, listed.unit_price) AS unit_price,
       listed.unit_price AS old_price, change_id, effective_at
FROM product_prices AS listed FULL JOIN winners USING (product_id)
WHERE change_id IS NULL OR winners.unit_price IS NOT NULL

SELECT record_id, product_id, amount, unit_price, unit_price * amount AS line_cost,
       unit_price IS NULL AS unpriced
FROM till_records LEFT JOIN product_prices USING (product_id)

-- An expression: total_cost in the fewest digits that read back the same, with at least one decimal.
-- Very large and very small costs take an exponent, as in 1.0E16.
CASE
    WHEN total_cost IS NULL OR NOT isfinite(total_cost) THEN 'null'
    WHEN total_cost = 0 OR (abs(total_cost) >= 1e-3 AND abs(total_cost) < 1e7) THEN total_cost::VARCHAR
    ELSE if(total_cost < 0, '-', '')
        || regexp_replace(regexp_replace(total_cost::VARCHAR, 'e.*|\D', '', 'g') || '0',
                          '^0*(\d)(\d+?)0*$', '\1.\2')
        || 'E' || split_part(printf('%.17e', total_cost), 'e', 2)::INTEGER
END

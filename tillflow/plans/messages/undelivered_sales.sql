SELECT min(line_id) AS line_id, arg_min(sender_id, line_id) AS sender_id,
       arg_min(logged_at, line_id) AS logged_at,
       transaction_ts, shop_id, product_id, amount, cost::DOUBLE AS total_cost, count(*) AS n_lines
FROM ({{logged_sales}}) AS logged
ANTI JOIN ({{topic_sales}}) AS received USING (transaction_ts, shop_id, product_id, amount, cost)
GROUP BY transaction_ts, shop_id, product_id, amount, cost

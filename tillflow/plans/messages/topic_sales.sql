-- Every message of the sales topic with its decoded values, and its cost in cents as cost.
SELECT *, try_cast(total_cost AS DECIMAL(18, 2)) AS cost,
       date_trunc('minute', transaction_ts) AS minute_start
FROM (SELECT *, {{sale_values}} FROM ({{topic_documents}}))

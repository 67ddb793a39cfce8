WITH sales AS (
    SELECT *, received_at < hour_start + INTERVAL 1 HOUR AS prompt,
           (SELECT max(received_at)::DATE FROM till_records) AS target_day
    FROM ({{timed_sales}})
    WHERE shop_id IS NOT NULL
), uplifts AS (
    SELECT shop_id, (count(*) + 1) / (count(*) FILTER (prompt) + 1) AS learned
    FROM sales
    WHERE received_at < target_day
    GROUP BY shop_id
)
SELECT shop_id, hour_start AS window_start, count(*) FILTER (prompt) AS n_prompt,
       coalesce(any_value(learned), 1) AS uplift, n_prompt * uplift AS estimate, count(*) AS n_sales
FROM sales LEFT JOIN uplifts USING (shop_id)
WHERE event_date = target_day
GROUP BY shop_id, hour_start

WITH minute_counts AS (
    SELECT event_date, wait_minutes, minute_start, shop_id, count(*) AS sold,
           count(*) FILTER (received_at < minute_start + to_minutes(1 + wait_minutes)) AS arrived
    FROM (SELECT *, unnest([0, 1, 5, 15, 60, 1440]) AS wait_minutes FROM ({{timed_sales}}))
    GROUP BY ALL
)
SELECT event_date, wait_minutes, sum(sold)::BIGINT AS n_sales, sum(arrived)::BIGINT AS n_arrived,
       count(*) AS n_windows, count(*) FILTER (arrived = sold) AS n_complete,
       n_complete / n_windows AS complete_share
FROM minute_counts
GROUP BY event_date, wait_minutes

-- The decoded sales topic with batch_date, late_limit and whether the updating job keeps a message.
WITH arrived AS ({{topic_sales}})
{{judged_by_date}}

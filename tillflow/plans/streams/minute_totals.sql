-- A select list: the totals of a minute and shop.
minute_start AS window_start, minute_start + INTERVAL 1 MINUTE AS window_end, shop_id,
sum(cost)::DOUBLE AS total_cost, count(*) AS n_sales

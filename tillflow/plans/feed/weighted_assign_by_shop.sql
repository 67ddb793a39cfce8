SELECT draft_id, shop_id, product_id,
       CASE WHEN shop_id IS NULL THEN 'no_shop'
            WHEN shop_id NOT IN (SELECT shop_id FROM shop_product_weights) THEN 'no_weights'
            WHEN product_id IS NULL THEN 'no_product'
            ELSE 'assigned' END AS status
FROM ({{drawn_drafts}})

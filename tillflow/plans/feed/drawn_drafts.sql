-- Each draft with the shop, product and item count that its draws pick.
WITH shops AS (
    SELECT shop_id, sum(weight) OVER (ORDER BY shop_id) AS total FROM shop_weights
), products AS (
    SELECT shop_id, product_id, sum(weight) OVER (PARTITION BY shop_id ORDER BY product_id) AS total
    FROM shop_product_weights
), amounts AS (
    SELECT amount, sum(weight) OVER (ORDER BY amount) AS total FROM amount_weights
), drafts AS (
    SELECT *, (SELECT min(shop_id) FROM shops WHERE total >= shop_draw) AS shop_id,
           (SELECT min(amount) FROM amounts WHERE total >= amount_draw) AS amount
    FROM record_drafts
)
SELECT *, (SELECT min(product_id) FROM products
           WHERE products.shop_id = drafts.shop_id AND total >= product_draw) AS product_id
FROM drafts

SELECT draft_id, shop_id, amount FROM ({{drawn_drafts}})

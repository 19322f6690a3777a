SELECT source, entry_id, shop_id, ts, category, item, counted AS quantity, priced AS amount
FROM dated WHERE is_cash AND in_range

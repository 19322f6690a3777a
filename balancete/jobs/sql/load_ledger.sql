SELECT source, entry_id, shop_id, kind, ts, category, item, counted AS quantity, priced AS amount FROM ledger

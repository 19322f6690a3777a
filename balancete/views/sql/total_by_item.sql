SELECT shop_id, trimmed_item AS item, sum(value) AS amount FROM ledger WHERE trimmed_item IS NOT NULL GROUP BY ALL

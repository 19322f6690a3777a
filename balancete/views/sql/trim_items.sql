SELECT entry_id, item AS raw_item, trimmed_item AS item FROM ledger WHERE kind = 'purchase'

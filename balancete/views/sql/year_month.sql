SELECT entry_id, year, month FROM ledger WHERE kind = 'purchase'

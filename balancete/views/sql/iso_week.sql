SELECT entry_id, iso_week FROM ledger WHERE kind = 'purchase'

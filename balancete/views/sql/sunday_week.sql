SELECT entry_id, sunday AS sunday_week FROM ledger WHERE kind = 'purchase'

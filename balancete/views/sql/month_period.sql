SELECT entry_id, period FROM ledger WHERE kind = 'purchase'

SELECT entry_id, day - isodow(day)::INT AS prior_sunday_week FROM ledger WHERE kind = 'purchase'

SELECT entry_id, monday AS monday_week, monday + 6 AS week_end FROM ledger WHERE kind = 'purchase'

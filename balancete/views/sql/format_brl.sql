SELECT entry_id, 'R$ ' || translate(format('{:,.2f}', priced), ',.', '.,') AS brl FROM ledger WHERE kind = 'receipt'

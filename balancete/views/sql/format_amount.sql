SELECT entry_id, format('{:,.2f}', priced) AS grouped, priced::VARCHAR AS plain,
    'R$ ' || if(priced < 0, '-', '') || format('{:,}', round_even(abs(priced), 0)::BIGINT) AS whole
FROM ledger
WHERE kind = 'receipt'

SELECT shop_id, year, year = max(year) OVER (PARTITION BY shop_id) AS is_default,
    purchases, costs, receipts, balance,
    'R$ ' || translate(format('{:,.2f}', purchases), ',.', '.,') AS purchases_text,
    'R$ ' || translate(format('{:,.2f}', costs), ',.', '.,') AS costs_text,
    'R$ ' || translate(format('{:,.2f}', receipts), ',.', '.,') AS receipts_text,
    'R$ ' || translate(format('{:,.2f}', balance), ',.', '.,') AS balance_text
FROM purchase_years

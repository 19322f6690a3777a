SELECT shop_id, year, unnest([1, 2, 3, 4]) AS seq, unnest(['purchases', 'costs', 'receipts', 'balance']) AS label,
    unnest([purchases, costs, receipts, balance]) AS amount
FROM purchase_years

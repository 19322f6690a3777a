SELECT shop_id, category, sum(value) AS amount
FROM ledger WHERE kind = 'purchase' AND category IS NOT NULL GROUP BY ALL

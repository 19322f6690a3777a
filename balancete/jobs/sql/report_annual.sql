SELECT shop_id, year, month, purchases, costs, receipts, balance, delta, growth_pct,
    balance_comment AS "comment"
FROM annual_months
UNION ALL
SELECT shop_id, year, 0, purchases, costs, receipts, balance, NULL, NULL, NULL FROM purchase_years

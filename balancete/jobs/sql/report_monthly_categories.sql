SELECT shop_id, period, 'category' AS section,
    row_number() OVER (PARTITION BY shop_id, period ORDER BY category)::INT AS seq, category AS label, amount, pct
FROM category_months
UNION ALL
SELECT shop_id, period, 'total', 1, NULL, purchases, NULL FROM purchase_months

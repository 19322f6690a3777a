SELECT shop_id, source,
    CASE WHEN ts IS NULL THEN 'undated' WHEN y.balance IS NULL THEN 'no_purchase_year'
        WHEN m.balance IS NULL THEN 'no_purchase_month' WHEN is_cash AND category IS NULL THEN 'unlabelled'
        ELSE 'reported' END AS reason,
    count(*) AS entries, sum(value) AS amount
FROM ledger
LEFT JOIN purchase_years AS y USING (shop_id, year)
LEFT JOIN purchase_months AS m USING (shop_id, year, month)
WHERE is_cash OR source = 'vendas'
GROUP BY ALL

SELECT shop_id, year, month, measure, amount, amount::DOUBLE / whole::DOUBLE * 100 AS pct,
    if(balance >= 0, 'positivo', 'negativo') AS balance_sign
FROM (
    SELECT *, purchases + costs + receipts + abs(balance) AS whole,
        unnest(['Comprado', 'Custos', 'Recebido', 'Saldo']) AS measure,
        unnest([purchases, costs, receipts, abs(balance)]) AS amount
    FROM (SELECT * FROM annual_months UNION ALL BY NAME SELECT *, 0 AS "month" FROM purchase_years)
)
WHERE whole <> 0

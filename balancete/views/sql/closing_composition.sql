SELECT *, amount * 100 / nullif(sum(amount) OVER (PARTITION BY shop_id, year), 0) AS pct
FROM (
    SELECT shop_id, year, unnest(['Comprado', 'Custos', 'Recebido', 'Saldo']) AS measure,
        unnest([purchases, costs, receipts, abs(balance)]) AS amount
    FROM purchase_years
)
QUALIFY pct IS NOT NULL

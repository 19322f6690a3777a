SELECT *, 'R$ ' || translate(format('{:,.2f}', bar_amount), ',.', '.,') AS bar_label
FROM (
    SELECT shop_id, period, unnest(['Comprado', 'Custos', 'Recebido', 'Saldo']) AS measure,
        unnest([1, 2, 3, 4]) AS seq, unnest([purchases, costs, receipts, balance]) AS amount,
        unnest([purchases, costs, receipts, abs(balance)]) AS bar_amount
    FROM annual_months
)

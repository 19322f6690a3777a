SELECT shop_id, measure, period, amount,
    printf('Mês com maior %s: %02d/%d - R$ ', measure, month, year)
        || translate(format('{:,.2f}', amount), ',.', '.,') AS "comment"
FROM (
    SELECT *, unnest(['gasto', 'lucro', 'venda', 'custo']) AS measure,
        unnest([outflow, profit, sales, costs]) AS amount
    FROM purchase_months
)
QUALIFY row_number() OVER (PARTITION BY shop_id, measure ORDER BY amount DESC, period) = 1

SELECT *
FROM (
    SELECT shop_id, unnest(['gasto', 'lucro', 'venda', 'custo']) AS measure, period,
        unnest([outflow, profit, sales, costs]) AS amount
    FROM purchase_months
)
QUALIFY row_number() OVER (PARTITION BY shop_id, measure ORDER BY amount DESC, period) = 1

SELECT shop_id, chart, series, period,
    dense_rank() OVER (PARTITION BY shop_id, chart ORDER BY period)::INT AS seq, amount
FROM (
    SELECT shop_id, 'monthly' AS chart, unnest(['Compras', 'Vendas', 'Custos', 'Lucro']) AS series, period,
        unnest([purchases, sales, costs, profit]) AS amount
    FROM purchase_months
    UNION ALL
    SELECT shop_id, 'weekly', unnest(['Gastos', 'Vendas']), first_day::VARCHAR, unnest([expenses, sales])
    FROM simple_periods
    WHERE grain = 'week'
)

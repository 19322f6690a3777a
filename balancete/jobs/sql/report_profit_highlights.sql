SELECT shop_id, period, purchases, sales, costs, outflow, profit,
    outflow * 100 / nullif(sum(outflow) OVER (PARTITION BY shop_id), 0) AS outflow_pct,
    row_number() OVER (PARTITION BY shop_id ORDER BY outflow DESC, period) = 1 AS peak_outflow,
    row_number() OVER (PARTITION BY shop_id ORDER BY profit DESC, period) = 1 AS peak_profit,
    row_number() OVER (PARTITION BY shop_id ORDER BY sales DESC, period) = 1 AS peak_sales,
    row_number() OVER (PARTITION BY shop_id ORDER BY costs DESC, period) = 1 AS peak_costs
FROM purchase_months
UNION ALL
SELECT shop_id, 'all', sum(purchases), sum(sales), sum(costs), sum(outflow), sum(profit), NULL,
    false, false, false, false
FROM purchase_months
GROUP BY shop_id

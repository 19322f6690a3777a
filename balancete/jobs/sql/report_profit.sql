WITH months AS (SELECT * FROM purchase_months WHERE shop_id IN (SELECT shop_id FROM vendas))
SELECT shop_id, period, row_number() OVER (PARTITION BY shop_id ORDER BY period)::INT AS seq,
    month || '/' || year AS heading, purchases, sales, costs, profit, 'Lucro: R$ ' || profit AS profit_text
FROM months
UNION ALL
SELECT shop_id, 'all', count(*)::INT + 1, 'Fechamento Anual', sum(purchases), sum(sales), sum(costs),
    sum(profit), 'Lucro Total: R$ ' || sum(profit)
FROM months
GROUP BY shop_id

SELECT shop_id, sum(purchases) AS purchases, sum(sales) AS sales, sum(costs) AS costs, sum(outflow) AS outflow,
    sum(profit) AS profit
FROM purchase_months
GROUP BY shop_id

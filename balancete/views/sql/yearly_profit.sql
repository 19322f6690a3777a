SELECT shop_id, year, count(*)::INT AS "months", sum(purchases) AS purchases, sum(m.sales) AS sales,
    sum(costs) AS costs, sum(m.profit) AS profit,
    if(sum(m.sales) > 0, sum(m.profit) * 100 / sum(m.sales), NULL) AS margin_pct,
    first(month ORDER BY m.profit DESC, month) AS best_month, first(month ORDER BY m.profit, month) AS worst_month
FROM purchase_months AS m
GROUP BY shop_id, year

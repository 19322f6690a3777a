SELECT shop_id, monday AS week_start, week_no,
    printf('Semana %d (%s a %s)', week_no, strftime(monday, '%d/%m/%Y'), strftime(monday + 6, '%d/%m/%Y'))
        AS heading,
    sum(purchase) FILTER (in_range) AS purchases, sum(cost) FILTER (in_range) AS costs,
    sum(receipt) FILTER (in_range) AS receipts, sum(flow) FILTER (in_range) AS balance,
    sum(cost) AS whole_week_costs, sum(receipt) AS whole_week_receipts
FROM dated JOIN range_weeks USING (shop_id, monday)
GROUP BY shop_id, monday, week_no

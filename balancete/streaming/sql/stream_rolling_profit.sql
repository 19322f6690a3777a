SELECT shop_id, window_start, sum(sales) AS sales, sum(expenses) AS expenses, sum(profit) AS profit
FROM (SELECT *, first_day - unnest([0, 7, 14, 21]) AS window_start FROM simple_periods WHERE grain = 'week')
GROUP BY ALL

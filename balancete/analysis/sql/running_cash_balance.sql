SELECT shop_id, day, net, running_balance,
    max(running_balance) OVER (PARTITION BY shop_id ORDER BY day) - running_balance AS drawdown,
    sum(outflow) OVER (PARTITION BY shop_id ORDER BY day RANGE INTERVAL 29 DAY PRECEDING) AS outflow_30d
FROM (
    SELECT shop_id, day, sum(flow) AS net, sum(purchase + cost) AS outflow,
        sum(sum(flow)) OVER (PARTITION BY shop_id ORDER BY day) AS running_balance
    FROM dated
    WHERE is_cash
    GROUP BY shop_id, day
)

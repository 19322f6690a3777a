SELECT shop_id, sum(purchase) AS purchases, sum(cost) AS costs, sum(receipt) AS receipts, sum(flow) AS balance
FROM dated
WHERE in_range
GROUP BY shop_id
HAVING bool_or(kind = 'purchase')

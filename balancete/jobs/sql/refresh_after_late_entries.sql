SELECT shop_id, period,
    CASE WHEN bool_and(is_new) THEN 'new' WHEN bool_or(is_new) THEN 'restated' ELSE 'unchanged' END AS state,
    count(*) FILTER (is_new) AS new_entries, sum(flow) FILTER (NOT is_new) AS balance_before,
    sum(purchase) AS purchases, sum(cost) AS costs, sum(receipt) AS receipts, sum(flow) AS balance
FROM (SELECT *, saved_at >= TIMESTAMP '2025-07-01' AS is_new FROM dated WHERE is_cash)
GROUP BY shop_id, period

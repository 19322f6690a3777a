SELECT report, report_period AS period, shop_id, if(year < 2025, 1, 2) AS run_no, sum(purchase) AS purchases,
    sum(cost) AS costs, sum(receipt) AS receipts, sum(flow) AS balance
FROM (
    SELECT *, unnest(['annual', 'monthly']) AS report, unnest([year::VARCHAR, period]) AS report_period
    FROM dated
    WHERE year >= 2025 OR saved_at < TIMESTAMP '2025-07-01'
)
GROUP BY report, report_period, shop_id, year
HAVING bool_or(kind = 'purchase')

WITH owed AS (
    SELECT shop_id, report, report_period AS period, max(saved_at) AS last_saved_at, sum(purchase) AS purchases,
        sum(cost) AS costs, sum(receipt) AS receipts, sum(flow) AS balance
    FROM (
        SELECT *, unnest(['annual', 'monthly']) AS report, unnest([year::VARCHAR, period]) AS report_period
        FROM dated WHERE is_cash
    )
    GROUP BY shop_id, report, report_period
    HAVING bool_or(kind = 'purchase')
),
history AS (
    SELECT shop_id, report, if(report = 'annual', ano::VARCHAR, printf('%d-%02d', ano, mes)) AS period,
        count(*) AS attempts, max(logged_at) FILTER (outcome = 'ok') AS last_ok_at
    FROM report_runs
    GROUP BY ALL
)
SELECT shop_id, report, period,
    CASE WHEN attempts IS NULL THEN 'never_run' WHEN last_ok_at IS NULL THEN 'failed' ELSE 'stale' END AS reason,
    last_ok_at, purchases, costs, receipts, balance
FROM owed LEFT JOIN history USING (shop_id, report, period)
WHERE last_ok_at IS NULL OR last_saved_at > last_ok_at

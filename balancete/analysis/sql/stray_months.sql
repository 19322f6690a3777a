WITH months AS (
    SELECT shop_id, period, year * 12 + month AS month_no, count(*) AS entries, sum(value) AS amount
    FROM bought GROUP BY ALL
)
SELECT a.shop_id, a.period, b.period AS nearest_period, abs(a.month_no - b.month_no) AS gap_months, a.entries,
    a.amount
FROM months AS a JOIN months AS b ON a.shop_id = b.shop_id AND a.period <> b.period
QUALIFY row_number() OVER (PARTITION BY a.shop_id, a.period ORDER BY gap_months, b.period) = 1
    AND gap_months >= 3

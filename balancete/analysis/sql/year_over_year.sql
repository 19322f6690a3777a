WITH months AS (
    SELECT shop_id, kind || 's' AS series, year, month, sum(value) AS amount FROM dated WHERE is_cash GROUP BY ALL
)
SELECT a.shop_id, a.series, a.year, a.month, a.amount,
    sum(b.amount) FILTER (b.year = a.year - 1 AND b.month = a.month) AS prior_amount,
    (a.amount - prior_amount) * 100 / nullif(abs(prior_amount), 0) AS change_pct,
    sum(b.amount) FILTER (b.year = a.year) AS ytd,
    coalesce(sum(b.amount) FILTER (b.year = a.year - 1), 0) AS prior_ytd
FROM months AS a JOIN months AS b ON a.shop_id = b.shop_id AND a.series = b.series AND b.month <= a.month
GROUP BY a.shop_id, a.series, a.year, a.month, a.amount

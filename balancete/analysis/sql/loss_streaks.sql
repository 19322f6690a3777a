WITH marked AS (
    SELECT *, lead(period) OVER w IS NULL AS is_last,
        (lag(balance) OVER w < 0 AND lag(year * 12 + month) OVER w = year * 12 + month - 1) IS NOT TRUE AS starts
    FROM cash_months
    WINDOW w AS (PARTITION BY shop_id ORDER BY period)
)
SELECT shop_id, first_period, max(period) AS last_period, count(*)::INT AS "months", sum(balance) AS loss,
    bool_or(is_last) AS ongoing
FROM (
    SELECT *, max(if(starts, period, NULL)) OVER (PARTITION BY shop_id ORDER BY period) AS first_period
    FROM marked WHERE balance < 0
)
GROUP BY shop_id, first_period

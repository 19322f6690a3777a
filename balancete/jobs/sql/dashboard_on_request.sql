WITH choices AS (
    SELECT request_id, shop_id,
        coalesce(ano, (SELECT max(year) FROM bought WHERE shop_id = request.shop_id)) AS "year"
    FROM report_requests AS request
    WHERE report = 'dashboard'
)
SELECT request_id, kind || 's' AS series, month, shop_id, year, sum(value) AS amount
FROM choices JOIN dated USING (shop_id, year) SEMI JOIN purchase_years USING (shop_id, year)
WHERE is_cash
GROUP BY ALL

SELECT shop_id, kind || 's' AS series, month, year, sum(value) AS amount
FROM dated JOIN (SELECT shop_id, max(year) AS "year" FROM bought GROUP BY shop_id) USING (shop_id, year)
WHERE is_cash
GROUP BY ALL

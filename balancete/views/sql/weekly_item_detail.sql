SELECT shop_id, period, iso_week, item, sum(units) AS quantity, sum(value) AS amount
FROM bought WHERE item IS NOT NULL GROUP BY ALL

SELECT shop_id, period, item, sum(units) AS quantity
FROM bought WHERE item IS NOT NULL GROUP BY shop_id, period, item
QUALIFY row_number() OVER (PARTITION BY shop_id, period ORDER BY quantity DESC, item) = 1

SELECT shop_id, sunday AS week_start, trimmed_item AS item, sum(value) AS amount
FROM bought WHERE trimmed_item IS NOT NULL GROUP BY ALL

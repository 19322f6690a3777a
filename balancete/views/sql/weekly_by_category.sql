SELECT shop_id, sunday AS week_start, category, sum(value) AS amount
FROM bought WHERE category IS NOT NULL GROUP BY ALL

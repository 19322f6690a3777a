SELECT shop_id, monday AS week_start, kind, category, sum(value) AS amount
FROM dated JOIN range_weeks USING (shop_id, monday)
WHERE kind IN ('cost', 'receipt') AND category IS NOT NULL
GROUP BY ALL

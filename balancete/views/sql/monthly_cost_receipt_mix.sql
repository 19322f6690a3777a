SELECT shop_id, period, kind, category, sum(value) AS amount
FROM dated WHERE kind IN ('cost', 'receipt') AND category IS NOT NULL GROUP BY ALL

SELECT shop_id, sunday AS week_start, category, sum(value) AS amount,
    coalesce(amount * 100 / nullif(sum(sum(value)) OVER (PARTITION BY shop_id, sunday), 0), 0) AS pct
FROM bought
GROUP BY shop_id, sunday, category
QUALIFY category IS NOT NULL

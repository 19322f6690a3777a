SELECT shop_id, sunday AS week_start, category, sum(value) AS amount,
    sum(sum(value)) OVER (PARTITION BY shop_id, sunday) AS week_total,
    if(week_total = 0, 0, amount * 100 / week_total) AS pct
FROM bought
GROUP BY shop_id, sunday, category
QUALIFY category IS NOT NULL

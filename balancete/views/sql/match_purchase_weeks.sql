SELECT w.shop_id, w.monday AS week_start, kind, sum(value) AS amount
FROM range_weeks AS w JOIN dated ON dated.shop_id = w.shop_id AND day BETWEEN w.monday AND w.monday + 6
WHERE is_cash AND (in_range OR kind <> 'purchase')
GROUP BY ALL

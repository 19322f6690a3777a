SELECT source, min(entry_id) AS first_entry_id, shop_id, ts, category AS label, priced AS amount,
    count(*) AS copies, sum(priced) - priced AS excess
FROM dated
WHERE is_cash AND priced IS NOT NULL
GROUP BY source, shop_id, ts, category, item, counted, priced
HAVING count(*) > 1

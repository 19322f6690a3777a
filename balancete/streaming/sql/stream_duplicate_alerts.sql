SELECT a.entry_id AS first_entry_id, b.entry_id AS second_entry_id, a.shop_id, a.priced AS amount,
    date_sub('second', a.saved_at, b.saved_at) AS seconds_apart
FROM bought AS a JOIN bought AS b
    ON a.shop_id = b.shop_id AND a.ts = b.ts AND a.priced = b.priced
    AND a.item IS NOT DISTINCT FROM b.item AND a.category IS NOT DISTINCT FROM b.category
    AND a.counted IS NOT DISTINCT FROM b.counted
WHERE (a.saved_at, a.entry_id) < (b.saved_at, b.entry_id) AND b.saved_at <= a.saved_at + INTERVAL 168 HOUR

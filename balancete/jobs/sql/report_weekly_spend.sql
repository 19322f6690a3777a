WITH totals AS (SELECT shop_id, sunday, sum(value) AS whole FROM bought GROUP BY ALL),
lines AS (
    SELECT shop_id, sunday, 'total' AS section, NULL AS label, whole AS amount FROM totals
    UNION ALL
    SELECT shop_id, sunday, 'category', category, sum(value) FROM bought WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT shop_id, sunday, 'item', trimmed_item, sum(value) FROM bought WHERE item IS NOT NULL GROUP BY ALL
)
SELECT shop_id, sunday AS week_start, section,
    row_number() OVER (PARTITION BY shop_id, sunday, section ORDER BY amount DESC, label)::INT AS seq,
    label, amount, CASE WHEN section = 'category' THEN if(whole = 0, 0, amount * 100 / whole) END AS pct
FROM lines JOIN totals USING (shop_id, sunday)

WITH entries AS (SELECT * FROM ledger WHERE kind = 'purchase'),
totals AS (
    SELECT shop_id, sum(value) AS whole, sum(value) FILTER (category IS NOT NULL) AS labelled
    FROM entries GROUP BY ALL
),
lines AS (
    SELECT shop_id, 'total' AS section, NULL AS label, whole AS amount FROM totals
    UNION ALL
    SELECT shop_id, 'category', category, sum(value) FROM entries WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT shop_id, 'item', trimmed_item, sum(value) FROM entries WHERE item IS NOT NULL GROUP BY ALL
)
SELECT shop_id, section, row_number() OVER (PARTITION BY shop_id, section ORDER BY amount DESC, label)::INT AS seq,
    label, amount,
    CASE WHEN section = 'category' THEN if(whole = 0, 0, amount * 100 / whole) END AS pct_of_all,
    CASE WHEN section = 'category' THEN amount * 100 / nullif(labelled, 0) END AS pct_of_labelled
FROM lines JOIN totals USING (shop_id)

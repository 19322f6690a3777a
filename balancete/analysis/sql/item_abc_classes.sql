SELECT shop_id, year, item, seq, amount, through * 100 / whole AS cumulative_pct,
    CASE WHEN through - amount < 0.80 * whole THEN 'A' WHEN through - amount < 0.95 * whole THEN 'B' ELSE 'C' END
        AS abc_class
FROM (
    SELECT *, row_number() OVER w::INT AS seq, sum(amount) OVER w AS through,
        sum(amount) OVER (PARTITION BY shop_id, year) AS whole
    FROM (SELECT shop_id, year, trimmed_item AS item, sum(value) AS amount FROM bought GROUP BY ALL)
    WHERE item <> '' AND amount > 0
    WINDOW w AS (PARTITION BY shop_id, year ORDER BY amount DESC, item)
)

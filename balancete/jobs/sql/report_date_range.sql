WITH entries AS (
    SELECT * FROM dated JOIN range_weeks USING (shop_id, monday)
    WHERE is_cash AND (in_range OR kind <> 'purchase')
),
shares AS (
    SELECT shop_id, kind, week_no, monday, category, sum(value) AS amount,
        sum(sum(value)) OVER (PARTITION BY shop_id, kind, week_no) AS labelled,
        CASE WHEN kind = 'purchase' THEN amount * 100 / nullif(labelled, 0) END AS pct
    FROM entries
    WHERE category IS NOT NULL
    GROUP BY shop_id, kind, week_no, monday, category
),
closings AS (
    SELECT shop_id, sum(purchase) AS p, sum(cost) AS c, sum(receipt) AS r, sum(flow) AS b
    FROM dated
    WHERE in_range
    GROUP BY shop_id
    HAVING bool_or(kind = 'purchase')
)
SELECT shop_id, kind AS section, week_no,
    row_number() OVER (PARTITION BY shop_id, kind, week_no ORDER BY pct DESC, category)::INT AS seq,
    monday AS week_start, category AS label, amount, pct
FROM shares
UNION ALL
SELECT shop_id, 'week_total', week_no, 1, monday, 'total', sum(value), NULL
FROM entries
WHERE kind = 'purchase'
GROUP BY shop_id, week_no, monday
HAVING count(category) > 0
UNION ALL
SELECT shop_id, 'closing', 0, unnest([1, 2, 3, 4]), NULL, unnest(['purchases', 'costs', 'receipts', 'balance']),
    unnest([p, c, r, b]), unnest([p, c, r, abs(b)]) * 100 / nullif(p + c + r + abs(b), 0)
FROM closings

WITH entries AS (
    SELECT shop_id, period, if(kind = 'purchase', 'week', kind) AS section, category AS label, value,
        if(kind = 'purchase', dense_rank() OVER (PARTITION BY shop_id, period, kind ORDER BY iso_week), 0)::INT
            AS week_no
    FROM dated SEMI JOIN purchase_months USING (shop_id, period)
    WHERE is_cash
),
shares AS (
    SELECT shop_id, period, section, week_no, label, sum(value) AS amount,
        amount * 100 / nullif(sum(sum(value)) OVER (PARTITION BY shop_id, period, section, week_no), 0) AS pct
    FROM entries
    WHERE label IS NOT NULL
    GROUP BY shop_id, period, section, week_no, label
)
SELECT shop_id, period, section, week_no,
    row_number() OVER (PARTITION BY shop_id, period, section, week_no ORDER BY pct DESC, label)::INT AS seq,
    label, amount, pct
FROM shares
UNION ALL
SELECT shop_id, period, 'closing', 0, unnest([1, 2, 3, 4]),
    unnest(['purchases', 'costs', 'receipts', 'balance']), unnest([purchases, costs, receipts, balance]), NULL
FROM purchase_months

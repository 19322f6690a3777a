WITH shares AS (
    SELECT shop_id, period, section, week, category AS label, sum(value) AS amount,
        amount * 100 / nullif(sum(sum(value)) OVER (PARTITION BY shop_id, period, section, week), 0) AS pct
    FROM (
        SELECT *, if(kind = 'cost', 'cost', 'week') AS section, if(kind = 'cost', 0, iso_week) AS "week"
        FROM dated SEMI JOIN purchase_months USING (shop_id, period)
        WHERE kind IN ('purchase', 'cost') AND category IS NOT NULL
    )
    GROUP BY shop_id, period, section, week, category
)
SELECT shop_id, period, section, week AS iso_week,
    row_number() OVER (PARTITION BY shop_id, period, section, week ORDER BY pct DESC, label)::INT AS seq,
    label, amount, pct
FROM shares
UNION ALL
SELECT shop_id, period, 'closing', 0, unnest([1, 2, 3]), unnest(['purchases', 'costs', 'outflow']),
    unnest([purchases, costs, outflow]), NULL
FROM purchase_months

WITH entries AS (
    SELECT 'typed' AS side, shop_id, ts, value,
        entry_id IN (SELECT entry_id FROM compra_edits WHERE edit_kind IN ('insert', 'update', 'delete')) AS is_edited
    FROM bought
    UNION ALL SELECT 'corrected', shop_id, ts, coalesce(amount, 0), edit_id IS NOT NULL FROM edited_purchases
    UNION ALL SELECT kind, shop_id, ts, value, false FROM dated WHERE kind IN ('cost', 'receipt')
),
closings AS (
    SELECT shop_id, period, bool_or(is_edited) AS is_touched,
        sum(value) FILTER (side = 'typed') AS spent_before,
        sum(value) FILTER (side = 'corrected') AS spent,
        sum(if(side = 'cost', value, 0)) AS paid,
        sum(if(side = 'receipt', value, 0)) AS received
    FROM (SELECT *, unnest([strftime(ts, '%Y'), strftime(ts, '%Y-%m')]) AS period FROM entries WHERE ts IS NOT NULL)
    GROUP BY shop_id, period
)
SELECT shop_id, period,
    CASE WHEN spent_before IS NULL THEN 'issued' WHEN spent IS NULL THEN 'withdrawn'
        WHEN is_touched THEN 'reissued' ELSE 'kept' END AS "action",
    received - spent_before - paid AS balance_before,
    spent AS purchases,
    if(spent IS NULL, NULL, paid) AS costs,
    if(spent IS NULL, NULL, received) AS receipts,
    received - spent - paid AS balance
FROM closings
WHERE coalesce(spent_before, spent) IS NOT NULL

WITH entries AS (
    SELECT shop_id, source, value, if(priced IS NULL, 0, TRY_CAST(trim(raw_text) AS DECIMAL(28, 6))) AS fine,
        unnest([period, strftime(ts, '%Y'), 'all']) AS span
    FROM ledger
)
SELECT shop_id, source, span AS period, count(*) FILTER (fine <> value) AS fine_entries, sum(fine) AS fine_total,
    if(abs(fine_total) % 0.02 = 0.005, trunc(fine_total, 2), round(fine_total, 2)) AS rounded_once,
    sum(value) AS rounded_each, rounded_once - rounded_each AS difference
FROM entries
WHERE span IS NOT NULL
GROUP BY shop_id, source, span

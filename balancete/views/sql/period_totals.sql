SELECT shop_id, source, grain, bucket AS period,
    row_number() OVER (PARTITION BY shop_id, source, grain ORDER BY bucket)::INT AS seq,
    count(*) AS entries, sum(value) AS amount
FROM (
    SELECT *, unnest(['week', 'month', 'year', 'all']) AS grain,
        unnest([monday::VARCHAR, period, year::VARCHAR, 'all']) AS bucket
    FROM ledger
)
WHERE bucket IS NOT NULL
GROUP BY shop_id, source, grain, bucket

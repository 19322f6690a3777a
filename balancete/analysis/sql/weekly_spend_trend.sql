WITH weeks AS (
    SELECT shop_id, sunday, count(entry_id) AS entries, coalesce(sum(value), 0) AS amount
    FROM (
        SELECT shop_id, unnest(generate_series(min(sunday), max(sunday), INTERVAL 7 DAY))::DATE AS sunday
        FROM bought GROUP BY shop_id
    )
    LEFT JOIN bought USING (shop_id, sunday)
    GROUP BY ALL
)
SELECT shop_id, sunday AS week_start, entries, amount,
    (amount + lag(amount) OVER w + lag(amount, 2) OVER w + lag(amount, 3) OVER w) / 4 AS average_4w,
    ((sunday - max(if(entries > 0, sunday, NULL)) OVER w) // 7)::INT AS idle_weeks
FROM weeks
WINDOW w AS (PARTITION BY shop_id ORDER BY sunday)

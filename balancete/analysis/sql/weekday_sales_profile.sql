SELECT shop_id, weekday, count(*) AS "days", sum(takings) AS amount, avg(takings) AS mean_takings,
    median((takings * 100)::BIGINT) / 100 AS median_takings,
    row_number() OVER (PARTITION BY shop_id ORDER BY median_takings DESC, weekday)::INT AS seq
FROM (
    SELECT shop_id, isodow(day)::INT AS weekday, sum(priced) AS takings
    FROM dated
    WHERE kind = 'sale' AND priced IS NOT NULL
    GROUP BY shop_id, day
)
GROUP BY shop_id, weekday

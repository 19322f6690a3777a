SELECT *, amount * 100 / nullif(max(if(grain = 'all', amount, NULL)) OVER (PARTITION BY year), 0) AS pct
FROM (
    SELECT year, grain, city, category, count(*) AS entries, count(DISTINCT shop_id) AS shop_count,
        sum(value) AS amount
    FROM (
        SELECT year, shop_id, value, unnest(['city_category', 'city', 'category', 'all']) AS grain,
            coalesce(unnest([city, city, '*', '*']), '') AS city,
            coalesce(unnest([folded_category, '*', folded_category, '*']), '') AS category
        FROM bought LEFT JOIN cities USING (shop_id)
    )
    GROUP BY ALL
)

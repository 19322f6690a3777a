WITH lines AS (
    SELECT shop_id, period, 'total' AS section, 0 AS iso_week, NULL AS label, NULL AS quantity,
        sum(value) AS amount
    FROM bought GROUP BY shop_id, period
    UNION ALL
    SELECT shop_id, period, 'top_item', 0, item, sum(units), sum(value)
    FROM bought WHERE item IS NOT NULL GROUP BY shop_id, period, item
    QUALIFY row_number() OVER (PARTITION BY shop_id, period ORDER BY sum(units) DESC, item) = 1
    UNION ALL
    SELECT shop_id, period, 'top_category', 0, category, NULL, amount
    FROM category_months
    QUALIFY row_number() OVER (PARTITION BY shop_id, period ORDER BY amount DESC, category) = 1
    UNION ALL
    SELECT shop_id, period, 'week_total', iso_week, NULL, NULL, sum(value)
    FROM bought GROUP BY shop_id, period, iso_week
    UNION ALL
    SELECT shop_id, period, 'week_item', iso_week, item, sum(units), sum(value)
    FROM bought WHERE item IS NOT NULL GROUP BY shop_id, period, iso_week, item
    UNION ALL
    SELECT shop_id, period, 'category', 0, category, NULL, amount FROM category_months
)
SELECT shop_id, period, section, iso_week,
    row_number() OVER (PARTITION BY shop_id, period, section, iso_week ORDER BY label)::INT AS seq,
    label, quantity, amount
FROM lines

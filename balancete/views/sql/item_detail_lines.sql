SELECT shop_id, period, iso_week, item,
    item || ': ' || rtrim(rtrim(sum(units)::VARCHAR, '0'), '.') || ' un - R$ ' || sum(value) AS line
FROM bought
WHERE item IS NOT NULL
GROUP BY shop_id, period, iso_week, item

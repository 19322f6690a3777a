SELECT *, row_number() OVER (PARTITION BY shop_id, period ORDER BY iso_week)::INT AS week_no
FROM (SELECT DISTINCT shop_id, period, iso_week FROM bought)

SELECT DISTINCT shop_id, unnest(['year', 'month', 'week']) AS grain,
    unnest([year::VARCHAR, period, monday::VARCHAR]) AS period
FROM bought

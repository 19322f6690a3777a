SELECT shop_id, grain, if(grain = 'week', first_day::VARCHAR, strftime(first_day, '%Y-%m')) AS period,
    row_number() OVER (PARTITION BY shop_id, grain ORDER BY first_day)::INT AS seq, sales, expenses, profit
FROM simple_periods

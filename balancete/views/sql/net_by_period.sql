SELECT shop_id, grain, first_day, profit FROM simple_periods

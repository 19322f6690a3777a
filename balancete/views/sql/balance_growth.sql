SELECT shop_id, period, balance, delta, growth_pct FROM annual_months

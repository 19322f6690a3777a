SELECT shop_id, period, category, amount, pct FROM category_months

SELECT shop_id, period, category, amount FROM category_months

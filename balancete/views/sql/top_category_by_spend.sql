SELECT shop_id, period, category, amount
FROM category_months
QUALIFY row_number() OVER (PARTITION BY shop_id, period ORDER BY amount DESC, category) = 1

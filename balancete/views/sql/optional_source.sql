SELECT shop_id, period, has_sales, sales, profit FROM purchase_months

SELECT shop_id, period, purchases, sales, costs, outflow, profit FROM purchase_months

SELECT shop_id, period, purchases, costs, receipts, balance FROM cash_months

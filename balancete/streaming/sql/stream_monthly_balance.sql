SELECT shop_id, period, entries, purchases, costs, receipts, balance FROM cash_months

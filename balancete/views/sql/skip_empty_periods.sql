SELECT shop_id, period, entries, has_purchases, has_costs, has_receipts FROM cash_months

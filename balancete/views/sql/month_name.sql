SELECT entry_id, month_name FROM ledger LEFT JOIN purchase_months USING (shop_id, period) WHERE kind = 'purchase'

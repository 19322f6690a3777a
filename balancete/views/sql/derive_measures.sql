SELECT shop_id, period, outflow, balance, profit FROM book_months

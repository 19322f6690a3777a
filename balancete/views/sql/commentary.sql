SELECT shop_id, year, month, balance_comment AS "comment" FROM annual_months

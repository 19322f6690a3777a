SELECT * FROM purchase_years

SELECT * FROM edited_purchases

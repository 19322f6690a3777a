SELECT shop_id, period, if(balance >= 0, 'positivo', 'negativo') AS balance_sign, abs(balance) AS magnitude
FROM cash_months

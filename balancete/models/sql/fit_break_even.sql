SELECT shop_id, count(*)::INT AS "months", regr_intercept(outflow, receipts) AS fixed_outflow,
    regr_slope(outflow, receipts) AS variable_rate,
    if(count(DISTINCT outflow) > 1, regr_r2(outflow, receipts), NULL) AS r_squared,
    if(fixed_outflow > 0 AND variable_rate < 1, fixed_outflow / (1 - variable_rate), NULL) AS break_even
FROM purchase_months
WHERE has_costs AND has_receipts
GROUP BY shop_id
HAVING count(*) >= 6 AND count(DISTINCT receipts) > 1

SELECT entry_id, year, month, period, month_name, monday AS monday_week, monday + 6 AS week_end, iso_week,
    sunday AS sunday_week, day - isodow(day)::INT AS prior_sunday_week, strftime(day, '%d/%m/%Y') AS day_label,
    strftime(day, '%d%m') AS day_code, strftime(day, '%m/%Y') AS month_label,
    strftime(day, '%-m/%Y') AS short_month_label
FROM ledger LEFT JOIN purchase_months USING (shop_id, year, month, period)
WHERE kind = 'purchase'

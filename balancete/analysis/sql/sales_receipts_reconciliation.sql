SELECT shop_id, period,
    CASE WHEN has_sales AND has_receipts THEN 'both' WHEN has_sales THEN 'sales_only' ELSE 'receipts_only' END
        AS coverage,
    sales, receipts, sales - receipts AS gap, sum(gap) OVER (PARTITION BY shop_id ORDER BY period) AS open_gap,
    receipts * 100 / nullif(sales, 0) AS received_pct
FROM book_months
WHERE has_sales OR has_receipts

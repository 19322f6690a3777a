SELECT shop_id, year, month, logged_at, coalesce(sum(flow) FILTER (saved_at <= logged_at), 0) AS balance_then,
    coalesce(sum(flow), 0) AS balance_now, balance_now - balance_then AS drift,
    count(*) FILTER (is_cash AND saved_at > logged_at) AS later_entries
FROM (
    SELECT DISTINCT shop_id, ano AS "year", mes AS "month", logged_at
    FROM report_runs
    WHERE report = 'monthly' AND outcome = 'ok' AND ano IS NOT NULL AND mes BETWEEN 1 AND 12
)
LEFT JOIN dated USING (shop_id, year, month)
GROUP BY shop_id, year, month, logged_at

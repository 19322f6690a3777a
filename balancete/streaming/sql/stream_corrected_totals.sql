SELECT shop_id, strftime(ts, '%Y-%m') AS period, count(*) AS entries, coalesce(sum(amount), 0) AS purchases
FROM edited_purchases
WHERE ts IS NOT NULL
GROUP BY ALL

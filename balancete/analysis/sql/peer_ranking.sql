SELECT shop_id, year, city, balance, if(receipts > 0, balance * 100 / receipts, NULL) AS margin_pct,
    count(*) OVER w AS peers, rank() OVER (PARTITION BY city, year ORDER BY balance DESC)::INT AS city_rank,
    median(margin_pct) OVER w AS median_margin_pct
FROM purchase_years JOIN cities USING (shop_id)
WHERE city <> ''
WINDOW w AS (PARTITION BY city, year)

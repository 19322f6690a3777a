WITH requests AS (SELECT * FROM report_requests WHERE report = 'range'),
answers AS (
    SELECT request_id, count(DISTINCT monday) FILTER (kind = 'purchase')::INT AS weeks,
        sum(purchase) AS purchases, sum(cost) AS costs, sum(receipt) AS receipts, sum(flow) AS balance
    FROM requests JOIN dated USING (shop_id)
    WHERE ts BETWEEN range_start AND range_end
    GROUP BY request_id
    HAVING bool_or(kind = 'purchase')
)
SELECT request_id, shop_id,
    CASE WHEN weeks > 0 THEN 'ok' WHEN range_start <= range_end THEN 'no_purchases' ELSE 'invalid' END AS status,
    weeks, purchases, costs, receipts, balance
FROM requests LEFT JOIN answers USING (request_id)

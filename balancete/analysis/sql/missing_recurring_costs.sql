WITH bills AS (
    SELECT shop_id, folded_category AS category, year * 12 + month AS month_no, sum(value) AS amount
    FROM dated
    WHERE kind = 'cost' AND folded_category <> ''
    GROUP BY ALL
)
SELECT shop_id, period, category, avg(amount) AS expected_amount
FROM purchase_months JOIN bills USING (shop_id)
WHERE year * 12 + month - month_no BETWEEN 0 AND 3
GROUP BY shop_id, period, category
HAVING count(*) = 3 AND min(year * 12 + month - month_no) = 1

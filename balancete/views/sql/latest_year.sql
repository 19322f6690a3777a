SELECT shop_id, max(year) AS "year" FROM bought GROUP BY shop_id

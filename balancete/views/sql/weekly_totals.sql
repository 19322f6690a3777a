SELECT shop_id, sunday AS week_start, source, sum(value) AS amount FROM dated GROUP BY ALL

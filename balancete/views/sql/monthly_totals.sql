SELECT shop_id, source, period, sum(value) AS amount FROM dated GROUP BY ALL

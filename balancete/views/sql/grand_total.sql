SELECT shop_id, source, sum(value) AS amount FROM ledger GROUP BY ALL

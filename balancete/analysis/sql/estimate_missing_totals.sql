WITH usable AS (SELECT * FROM bought WHERE counted > 0 AND trimmed_item <> '')
SELECT a.entry_id, a.shop_id, a.trimmed_item AS item, b.entry_id AS source_entry_id,
    b.priced / b.counted AS unit_price, unit_price * a.counted AS estimate
FROM usable AS a
LEFT JOIN (SELECT * FROM usable WHERE priced > 0) AS b
    ON a.shop_id = b.shop_id AND a.trimmed_item = b.trimmed_item AND b.ts <= a.ts
WHERE a.priced IS NULL
QUALIFY row_number() OVER (PARTITION BY a.entry_id ORDER BY b.ts DESC, b.entry_id DESC) = 1

SELECT entry_id, shop_id, folded_item AS item, priced / counted AS unit_price,
    median(unit_price) OVER w AS median_price, count(*) OVER w AS peers
FROM bought
WHERE priced > 0 AND counted > 0 AND folded_item <> ''
WINDOW w AS (PARTITION BY folded_item, year)
QUALIFY peers >= 10 AND round(greatest(unit_price / median_price, median_price / unit_price), 11) > 5

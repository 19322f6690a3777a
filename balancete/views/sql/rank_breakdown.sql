SELECT shop_id, period, category,
    row_number() OVER (PARTITION BY shop_id, period ORDER BY amount DESC, category)::INT AS amount_seq,
    row_number() OVER (PARTITION BY shop_id, period ORDER BY amount * sign(labelled) DESC, category)::INT
        AS share_seq
FROM category_months

SELECT *, lag(period) OVER w AS previous_period, (unit_price / lag(unit_price) OVER w - 1) * 100 AS change_pct,
    (unit_price - lag(unit_price) OVER w) * quantity AS price_effect
FROM (
    SELECT shop_id, trimmed_item AS item, period, sum(counted) AS quantity, sum(priced) AS amount,
        amount / quantity AS unit_price
    FROM bought
    WHERE priced > 0 AND counted > 0 AND trimmed_item <> ''
    GROUP BY shop_id, trimmed_item, period
)
WINDOW w AS (PARTITION BY shop_id, item ORDER BY period)

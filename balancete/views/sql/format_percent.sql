SELECT shop_id, period, category, if(pct < 0, '-', '') || tenths // 10 || '.' || tenths % 10 || '%' AS pct_text
FROM (
    SELECT *, abs(amount * 100000)::HUGEINT AS n, nullif(abs(labelled * 100)::HUGEINT, 0) AS d,
        n // d + (2 * (n % d) + n // d % 2 > d)::INT AS tenths
    FROM category_months
)

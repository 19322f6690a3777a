SELECT shop_id, source, count(*) AS entries, count(*) FILTER (ts IS NULL) AS undated,
    count(*) FILTER (regexp_full_match(coalesce(raw_text, ''), '[\pZ\t-\r\x85]*')) AS blank_amounts,
    entries - count(priced) - blank_amounts AS bad_amounts,
    count(*) FILTER (priced < 0) AS negative_amounts,
    count(*) FILTER (is_cash AND coalesce(trimmed_category, '') = '') AS blank_labels,
    count(*) FILTER (trimmed_category NOT IN ('', category)) AS padded_labels,
    count(*) FILTER (saved_at::DATE - day > 30) AS late, min(day) AS first_day, max(day) AS last_day
FROM ledger
GROUP BY shop_id, source

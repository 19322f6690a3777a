SELECT sheet_id, row_no, raw_text,
    CASE WHEN bare IS NULL THEN 'blank' WHEN ts IS NULL THEN 'bad' ELSE 'ok' END AS status, ts,
    (contains(bare, '/') AND day(ts) <= 12 AND day(ts) <> month(ts)) IS TRUE AS ambiguous
FROM exported_cells
WHERE "header" IN ('Data', 'DATA', 'data')
QUALIFY col_no = min(col_no) OVER (PARTITION BY sheet_id)

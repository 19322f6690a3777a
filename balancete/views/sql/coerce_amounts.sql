SELECT source, entry_id, raw_text,
    CASE WHEN regexp_full_match(coalesce(raw_text, ''), '[\pZ\t-\r\x85]*') THEN 'blank'
        WHEN priced IS NULL THEN 'not_numeric' ELSE 'number' END AS status,
    priced AS amount
FROM ledger
WHERE source IN ('custos', 'vendas')

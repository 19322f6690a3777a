WITH layouts(sheet_name, needed) AS (
    VALUES ('compras da semana', ['Data', 'TOTAL', 'tipo', 'Itens', 'QUANTIDADE']),
        ('CUSTOS ', ['DATA', 'VALOR', 'TIPO']),
        ('Recebimentos', ['Data', 'VALOR', 'Fonte']),
        ('VENDAS ', ['Data', 'TOTAL']),
        ('Gastos', ['data', 'valor']),
        ('Vendas', ['data', 'valor'])
),
taken AS (
    SELECT sheet_id, row_no, shop_id, day_first, raw_text, bare, ts AS strict_ts,
        CASE "header" WHEN needed[1] THEN 'date' WHEN needed[2] THEN 'amount' END AS field
    FROM (SELECT DISTINCT sheet_id, row_no, shop_id, sheet_name, day_first FROM sheet_rows)
    JOIN layouts USING (sheet_name)
    JOIN exported_cells USING (sheet_id, row_no)
    WHERE "header" IN needed
    QUALIFY list_sort(list("header") OVER (PARTITION BY sheet_id, row_no)) = list_sort(needed)
),
readings AS (
    SELECT *,
        if(regexp_full_match(bare, '(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4})([ T]\d\d:\d\d(:\d\d)?)?'),
            translate(bare, 'T/', ' -'), NULL) AS spelled,
        try_strptime(regexp_replace(spelled, '^(\d\d?)-(\d\d?)-(\d{4})', '\3-\2-\1'),
            ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) AS by_day,
        try_strptime(regexp_replace(spelled, '^(\d\d?)-(\d\d?)-(\d{4})', '\3-\1-\2'),
            ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) AS by_month
    FROM taken
    WHERE field = 'date' AND bare IS NOT NULL
),
dates AS (
    SELECT *,
        if(day_first OR count(by_day) FILTER (by_month IS NULL) OVER sheet
            > count(by_month) FILTER (by_day IS NULL) OVER sheet, by_day, by_month) AS ts
    FROM readings
    WINDOW sheet AS (PARTITION BY sheet_id)
),
amounts AS (
    SELECT *,
        TRY_CAST(CASE
            WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN bare
            WHEN regexp_full_match(bare, '(R\$)? *-?(\d+|\d{1,3}(\.\d{3})+),\d\d?') THEN translate(bare, ',.R$ ', '.')
        END AS DECIMAL(18, 2)) AS amount
    FROM taken
    WHERE field = 'amount' AND bare IS NOT NULL
)
SELECT sheet_id, row_no, field, shop_id, raw_text,
    CASE WHEN ts IS NULL THEN 'unresolved' WHEN strict_ts IS NULL THEN 'recovered' ELSE 'corrected' END AS outcome,
    ts, NULL AS amount
FROM dates
WHERE (ts = strict_ts) IS NOT TRUE
UNION ALL
SELECT sheet_id, row_no, field, shop_id, raw_text, if(amount IS NULL, 'unresolved', 'recovered'), NULL, amount
FROM amounts
WHERE amount IS NULL OR bare <> trim(raw_text, ' ') OR ',' IN bare

WITH layouts(sheet_name, kind, needed) AS (
    VALUES ('compras da semana', 'purchase', ['Data', 'TOTAL', 'tipo', 'Itens', 'QUANTIDADE']),
        ('CUSTOS ', 'cost', ['DATA', 'VALOR', 'TIPO']),
        ('Recebimentos', 'receipt', ['Data', 'VALOR', 'Fonte']),
        ('VENDAS ', 'sale', ['Data', 'TOTAL']),
        ('Gastos', 'expense', ['data', 'valor']),
        ('Vendas', 'sale', ['data', 'valor'])
),
body AS (SELECT DISTINCT sheet_id, row_no, shop_id, sheet_name FROM sheet_rows WHERE row_no > 1),
picked AS (
    SELECT sheet_id, row_no, shop_id, kind,
        list_sort(list("header") FILTER ("header" IN needed)) = list_sort(needed) AS has_headers,
        count(bare) FILTER ("header" IN needed) AS filled,
        max(bare) FILTER ("header" = needed[1]) AS date_text,
        max(ts) FILTER ("header" = needed[1]) AS parsed,
        max(numeric_text) FILTER ("header" = needed[2]) AS amount,
        max(raw_text) FILTER ("header" = needed[3] AND bare IS NOT NULL) AS category,
        max(raw_text) FILTER ("header" = needed[4] AND bare IS NOT NULL) AS item,
        max(numeric_text) FILTER ("header" = needed[5]) AS quantity
    FROM body
    LEFT JOIN layouts USING (sheet_name)
    LEFT JOIN (
        SELECT *, if(regexp_full_match(raw_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), bare, NULL)
            AS numeric_text
        FROM exported_cells
    ) USING (sheet_id, row_no)
    GROUP BY sheet_id, row_no, shop_id, kind, needed
),
judged AS (
    SELECT *,
        CASE WHEN kind IS NULL THEN 'unknown_sheet' WHEN has_headers IS NOT TRUE THEN 'bad_header'
            WHEN filled = 0 THEN 'empty' WHEN date_text IS NOT NULL AND parsed IS NULL THEN 'bad_date'
            ELSE 'loaded' END AS status
    FROM picked
)
SELECT sheet_id, row_no, shop_id, status, kind, parsed AS ts, category, item,
    TRY_CAST(quantity AS DECIMAL(18, 3)) AS quantity, TRY_CAST(amount AS DECIMAL(18, 2)) AS amount
FROM judged WHERE status = 'loaded'
UNION ALL BY NAME
SELECT sheet_id, row_no, shop_id, status FROM judged WHERE status <> 'loaded'

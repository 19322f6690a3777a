-- Definitions shared by the DuckDB statements in the packages' sql folders, which the tests compare
-- the Spark queries with.
WITH typed AS (
    SELECT 'compras' AS source, 'purchase' AS kind, entry_id, shop_id, data_mov AS ts, saved_at,
        tipo AS category, itens AS item, quantidade::VARCHAR AS raw_quantity, total::VARCHAR AS raw_text
    FROM compras
    UNION ALL SELECT 'custos', 'cost', entry_id, shop_id, data_mov, saved_at, tipo, NULL, NULL, valor
    FROM custos
    UNION ALL SELECT 'recebimentos', 'receipt', entry_id, shop_id, data_mov, saved_at, fonte, NULL, NULL,
        valor::VARCHAR
    FROM recebimentos
    UNION ALL SELECT 'vendas', 'sale', entry_id, shop_id, data_mov, saved_at, NULL, NULL, NULL, total
    FROM vendas
    UNION ALL SELECT 'gastos', 'expense', entry_id, shop_id, data_mov, saved_at, NULL, NULL, NULL,
        valor::VARCHAR
    FROM gastos
    UNION ALL SELECT 'vendas_simples', 'sale', entry_id, shop_id, data_mov, saved_at, NULL, NULL, NULL,
        valor::VARCHAR
    FROM vendas_simples
),
ledger AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(trim(raw_text) AS DECIMAL(18, 2)) END AS priced,
        coalesce(priced, 0) AS value,
        TRY_CAST(raw_quantity AS DECIMAL(18, 3)) AS counted,
        coalesce(counted, 0) AS units,
        source IN ('compras', 'custos', 'recebimentos') AS is_cash,
        regexp_replace(item, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS trimmed_item,
        regexp_replace(category, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS trimmed_category,
        trim(regexp_replace(lower(strip_accents(item)), '[\pZ\t-\r\x85]+', ' ', 'g')) AS folded_item,
        trim(regexp_replace(lower(strip_accents(category)), '[\pZ\t-\r\x85]+', ' ', 'g')) AS folded_category,
        ts::DATE AS "day",
        year(ts)::INT AS "year",
        month(ts)::INT AS "month",
        strftime(ts, '%Y-%m') AS period,
        weekofyear(ts)::INT AS iso_week,
        ts::DATE - (isodow(ts) - 1)::INT AS monday,
        ts::DATE - dayofweek(ts)::INT AS sunday,
        ts BETWEEN TIMESTAMP '2025-04-24' AND TIMESTAMP '2025-05-17' AS in_range,
        if(source = 'compras', value, 0) AS purchase,
        if(source = 'custos', value, 0) AS cost,
        if(source = 'recebimentos', value, 0) AS receipt,
        if(source = 'vendas', value, 0) AS sale,
        receipt - purchase - cost AS flow
    FROM typed
),
dated AS (SELECT * FROM ledger WHERE ts IS NOT NULL),
bought AS (SELECT * FROM dated WHERE source = 'compras'),
book_months AS (
    SELECT shop_id, year, month, period,
        ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
            'Novembro', 'Dezembro'][month] AS month_name,
        count(*) FILTER (is_cash) AS entries,
        bool_or(source = 'compras') AS has_purchases, bool_or(source = 'custos') AS has_costs,
        bool_or(source = 'recebimentos') AS has_receipts, bool_or(source = 'vendas') AS has_sales,
        sum(purchase) AS purchases, sum(cost) AS costs, sum(receipt) AS receipts, sum(sale) AS sales,
        sum(flow) AS balance, sum(purchase + cost) AS outflow, sum(sale - purchase - cost) AS profit
    FROM dated
    WHERE is_cash OR source = 'vendas'
    GROUP BY shop_id, year, month, period
),
cash_months AS (SELECT * FROM book_months WHERE entries > 0),
purchase_months AS (SELECT * FROM book_months WHERE has_purchases),
purchase_years AS (
    SELECT shop_id, year, sum(purchase) AS purchases, sum(cost) AS costs, sum(receipt) AS receipts,
        sum(flow) AS balance
    FROM dated
    GROUP BY shop_id, year
    HAVING bool_or(source = 'compras')
),
annual_months AS (
    SELECT *, lag(balance) OVER (PARTITION BY shop_id, year ORDER BY month) AS previous,
        balance - previous AS delta,
        if(previous = 0, 0, delta::DOUBLE / abs(previous)::DOUBLE * 100) AS growth_pct,
        month_name || ': Saldo ' || if(balance >= 0, 'positivo', 'negativo') || ' de R$ '
            || translate(format('{:,.2f}', balance), ',.', '.,') || '.' AS balance_comment
    FROM cash_months SEMI JOIN purchase_years USING (shop_id, year)
),
category_months AS (
    SELECT shop_id, period, category, sum(value) AS amount,
        sum(sum(value)) OVER (PARTITION BY shop_id, period) AS labelled,
        amount::DOUBLE / nullif(labelled, 0)::DOUBLE * 100 AS pct
    FROM bought
    WHERE category IS NOT NULL
    GROUP BY shop_id, period, category
),
range_weeks AS (
    SELECT shop_id, monday, row_number() OVER (PARTITION BY shop_id ORDER BY monday)::INT AS week_no
    FROM bought
    WHERE in_range
    GROUP BY shop_id, monday
),
simple_periods AS (
    SELECT shop_id, grain, first_day, sum(if(kind = 'sale', value, 0)) AS sales,
        sum(if(kind = 'expense', value, 0)) AS expenses, sales - expenses AS profit
    FROM (
        SELECT *, unnest(['week', 'month']) AS grain, unnest([sunday, make_date(year, month, 1)]) AS first_day
        FROM dated
        WHERE source IN ('gastos', 'vendas_simples')
    )
    GROUP BY shop_id, grain, first_day
),
cities AS (
    SELECT shop_id, trim(regexp_replace(lower(strip_accents(city)), '[\pZ\t-\r\x85]+', ' ', 'g')) AS city
    FROM shops
),
exported_headers AS (
    SELECT sheet_id, col_no::INT AS col_no, raw_header,
        nullif(regexp_replace(raw_header, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS "header"
    FROM (
        SELECT DISTINCT sheet_id, generate_subscripts(cells, 1) AS col_no, unnest(cells) AS raw_header
        FROM sheet_rows
        WHERE row_no = 1
    )
),
exported_cells AS (
    SELECT sheet_id, row_no, col_no, "header", cells[col_no] AS raw_text,
        nullif(regexp_replace(raw_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS bare,
        CASE
            WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?')
                THEN try_strptime(replace(bare, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
            WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}')
                THEN if(day_first, try_strptime(bare, '%d/%m/%Y'), try_strptime(bare, '%m/%d/%Y'))
        END AS ts
    FROM (SELECT DISTINCT * FROM sheet_rows WHERE row_no > 1) JOIN exported_headers USING (sheet_id)
),
edited_purchases AS (
    SELECT entry_id, shop_id, data_mov AS ts, tipo AS category, itens AS item,
        TRY_CAST(quantidade::VARCHAR AS DECIMAL(18, 3)) AS quantity,
        TRY_CAST(total::VARCHAR AS DECIMAL(18, 2)) AS amount, edit_id
    FROM (
        SELECT * FROM compras
        UNION ALL BY NAME SELECT * FROM compra_edits WHERE edit_kind IN ('insert', 'update', 'delete')
    )
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
        AND edit_kind IS DISTINCT FROM 'delete'
)

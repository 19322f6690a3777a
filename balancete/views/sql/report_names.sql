SELECT shop_id, report, period, row_number() OVER (PARTITION BY shop_id, report ORDER BY period)::INT AS seq,
    title, output_name
FROM (
    SELECT shop_id, 'annual' AS report, year::VARCHAR AS period, 'Relatório Anual - ' || year AS title,
        'relatorio_anual_' || year AS output_name
    FROM purchase_years
    UNION ALL
    SELECT shop_id, 'monthly', period, 'Relatório - ' || month_name, 'relatorio_' || year || '_' || month
    FROM purchase_months
    UNION ALL
    SELECT DISTINCT shop_id, 'range', '2025-04-24_2025-05-17', 'Relatório - 24/04/2025 a 17/05/2025',
        'relatorio_2404_1705'
    FROM range_weeks
)

SELECT shop_id, sunday AS week_start FROM dated WHERE source = 'gastos'
UNION
SELECT shop_id, sunday FROM dated WHERE source = 'vendas_simples'

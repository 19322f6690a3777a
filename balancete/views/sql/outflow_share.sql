SELECT shop_id, period, outflow, outflow * 100 / nullif(sum(outflow) OVER (PARTITION BY shop_id), 0) AS outflow_pct
FROM purchase_months

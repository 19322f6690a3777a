SELECT entry_id, strftime(data_mov, '%d/%m/%Y') AS day_label, strftime(data_mov, '%d%m') AS day_code,
    strftime(data_mov, '%m/%Y') AS month_label, strftime(data_mov, '%-m/%Y') AS short_month_label
FROM compras

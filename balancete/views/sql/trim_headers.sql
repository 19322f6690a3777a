SELECT *, count("header") OVER (PARTITION BY sheet_id, "header") > 1 AS collides FROM exported_headers

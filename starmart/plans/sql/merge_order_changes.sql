SELECT $sale_columns, gross::DECIMAL(18, 2) AS gross_amount, net::DECIMAL(18, 2) AS net_amount, last_change_id
FROM $merged_sales

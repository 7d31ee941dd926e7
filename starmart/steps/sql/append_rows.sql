SELECT $sale_columns FROM src_sales
UNION ALL SELECT $sale_columns FROM $parsed_export WHERE reject_reason IS NULL

SELECT $sale_columns FROM src_sales

(SELECT *, $derived_sale_columns FROM src_sales)

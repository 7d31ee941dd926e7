SELECT $sale_columns, product_key FROM src_sales JOIN stored_dim_product ON product_id_nk = product_id WHERE is_current

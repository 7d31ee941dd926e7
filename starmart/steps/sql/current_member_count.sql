SELECT count(*) FILTER (is_current) AS total_rows FROM stored_dim_product

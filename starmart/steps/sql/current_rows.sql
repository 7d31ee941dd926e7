SELECT $readable FROM stored_dim_product WHERE is_current

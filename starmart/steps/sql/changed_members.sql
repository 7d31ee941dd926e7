SELECT $readable FROM stored_dim_product
WHERE product_key IN (SELECT product_key FROM $loaded_products WHERE action = 'closed')

SELECT product_id_nk FROM $loaded_products WHERE action = 'added'

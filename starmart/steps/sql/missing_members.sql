SELECT product_id_nk, $product_attributes, hash_diff FROM $loaded_products WHERE action = 'added'

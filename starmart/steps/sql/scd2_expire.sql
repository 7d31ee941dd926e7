SELECT * EXCLUDE (action) FROM $loaded_products WHERE action <> 'added'

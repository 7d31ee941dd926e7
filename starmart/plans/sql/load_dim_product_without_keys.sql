SELECT * EXCLUDE (product_key, action) FROM $loaded_products

SELECT product_id AS product_id_nk, $product_attributes FROM src_product

(SELECT product_id AS product_id_nk, $product_attributes, $md5_of_hash_text AS hash_diff
 FROM (SELECT *, $product_hash_text FROM src_product))

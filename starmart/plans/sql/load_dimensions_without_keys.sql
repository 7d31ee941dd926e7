SELECT * FROM (
    SELECT 'dim_product' AS dim, action, product_id_nk AS member_id, product_key AS closed_key, hash_diff
    FROM $loaded_products
    UNION ALL SELECT 'dim_state', action, state_id_nk, state_key, hash_diff FROM $loaded_states
    UNION ALL SELECT 'dim_sale_flags', action, NULL, NULL, hash_diff FROM $loaded_flags)
WHERE action <> 'kept'

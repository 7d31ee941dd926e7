WITH current_version AS (
    SELECT $readable FROM stored_dim_product WHERE is_current
    QUALIFY product_key = max(product_key) OVER (PARTITION BY product_id_nk)),
compared AS (
    SELECT product_id_nk AS product_id, product_key, a.hash_diff AS old_hash, b.hash_diff AS new_hash, concat_ws(',',
        if(a.product_sku IS DISTINCT FROM b.product_sku, 'product_sku', NULL),
        if(a.product_name IS DISTINCT FROM b.product_name, 'product_name', NULL),
        if(a.product_category IS DISTINCT FROM b.product_category, 'product_category', NULL),
        if(a.item_group IS DISTINCT FROM b.item_group, 'item_group', NULL),
        if(a.kit_type IS DISTINCT FROM b.kit_type, 'kit_type', NULL),
        if(a.channels IS DISTINCT FROM b.channels, 'channels', NULL),
        if(a.demographic IS DISTINCT FROM b.demographic, 'demographic', NULL),
        if(a.retail_price IS DISTINCT FROM b.retail_price, 'retail_price', NULL)) AS differing
    FROM current_version a FULL JOIN $product_members b USING (product_id_nk))
SELECT product_id, product_key,
       CASE WHEN old_hash IS NULL THEN 'new' WHEN new_hash IS NULL THEN 'absent'
            WHEN old_hash <> new_hash THEN 'changed' WHEN differing <> '' THEN 'hidden' ELSE 'unchanged' END AS status,
       if(status IN ('new', 'absent'), NULL, differing) AS changed_columns
FROM compared

WITH products AS $loaded_products,
successors AS (
    SELECT product_id_nk, first(hash_diff) AS new_hash_diff FROM products WHERE is_current GROUP BY product_id_nk)
SELECT product_key AS old_product_key, product_id_nk, new_hash_diff, count(*) AS fact_count, $net_total AS net_amount
FROM $matched_sales JOIN products USING (product_key) JOIN successors USING (product_id_nk)
WHERE in_calendar AND action = 'closed'
GROUP BY ALL

WITH RECURSIVE listings AS (
    SELECT product_id, nullif(lower(trim(product_sku, ' ')), '') AS sku FROM src_product
    UNION SELECT product_id_nk, nullif(lower(trim(product_sku, ' ')), '') FROM stored_dim_product),
spokes AS (SELECT product_id, min(product_id) OVER (PARTITION BY sku) AS hub FROM listings WHERE sku IS NOT NULL),
links AS (SELECT product_id, hub AS neighbour FROM spokes UNION SELECT hub, product_id FROM spokes),
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM listings
    WHERE product_id NOT IN (SELECT product_id FROM spokes WHERE hub < product_id)
    UNION SELECT neighbour, origin FROM reached JOIN links USING (product_id))
SELECT product_id, min(origin) AS durable_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY product_id

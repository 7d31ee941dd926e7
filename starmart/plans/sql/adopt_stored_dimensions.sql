WITH versions AS (
    SELECT 'dim_product' AS dim, product_key AS key, product_id_nk::TEXT AS member, is_current, start_date, hash_diff,
           $product_hash_text
    FROM stored_dim_product
    UNION ALL
    SELECT 'dim_state', state_key, state_id_nk::TEXT, is_current, start_date, hash_diff,
           concat('|', state_code, '|', state_name, '|', time_zone, '|', region_id, '|', region_name)
    FROM stored_dim_state
    UNION ALL
    SELECT 'dim_sale_flags', flags_key, concat(has_discount, is_promo, ':' || promotion_code), is_current, start_date,
           hash_diff, concat('|', coalesce(promotion_code, '<NULL>'), '|', has_discount::INT, '|', is_promo::INT)
    FROM stored_dim_flags),
counted AS (
    SELECT *, count(*) FILTER (is_current) OVER (PARTITION BY dim, member) AS currents,
           lower(hex(hash_diff)) <> $md5_of_hash_text AS is_stale
    FROM versions)
SELECT dim, count(key) AS total_rows, count(*) FILTER (is_current) AS current_rows,
       count(DISTINCT member) AS member_count, count(DISTINCT member) FILTER (currents = 0) AS no_current_members,
       count(DISTINCT member) FILTER (currents > 1) AS multi_current_members,
       count(*) FILTER (is_stale) AS hash_mismatches, max(key) AS max_key,
       strftime(max(start_date), '%Y-%m-%d %H:%M:%S') AS last_start
FROM (VALUES ('dim_product'), ('dim_state'), ('dim_sale_flags')) AS names (dim) LEFT JOIN counted USING (dim)
GROUP BY dim

-- The product dimension after the standard load, with each row's action. Added rows have no key.
(WITH members AS $product_members,
 stored AS (
     SELECT old.*, if(is_current AND old.hash_diff <> members.hash_diff, 'closed', 'kept') AS action
     FROM (SELECT $readable FROM stored_dim_product) old LEFT JOIN members USING (product_id_nk))
 SELECT $closed_by_load FROM stored
 UNION ALL BY NAME
 SELECT *, $opened_by_load FROM members
 WHERE product_id_nk NOT IN (SELECT product_id_nk FROM stored WHERE is_current AND action = 'kept'))

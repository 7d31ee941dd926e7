-- The state dimension after the standard load, with each row's action. Added rows have no key.
(WITH members AS (
     SELECT state_id AS state_id_nk, * EXCLUDE (state_id, hash_text), $md5_of_hash_text AS hash_diff
     FROM (SELECT *, concat('|', state_code, '|', state_name, '|', time_zone,
                            '|', region_id, '|', region_name) AS hash_text
           FROM src_state JOIN src_region USING (region_id))),
 stored AS (
     SELECT old.*, if(is_current AND old.hash_diff <> members.hash_diff, 'closed', 'kept') AS action
     FROM (SELECT $readable FROM stored_dim_state) old LEFT JOIN members USING (state_id_nk))
 SELECT $closed_by_load FROM stored
 UNION ALL BY NAME
 SELECT *, $opened_by_load FROM members
 WHERE state_id_nk NOT IN (SELECT state_id_nk FROM stored WHERE is_current AND action = 'kept'))

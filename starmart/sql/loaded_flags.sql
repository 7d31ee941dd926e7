-- The flag dimension after the standard load, with each row's action. Added rows have no key.
(SELECT $readable, 'kept' AS action FROM stored_dim_flags
 UNION ALL BY NAME
 SELECT *, $opened_by_load FROM $flag_members sale
 WHERE NOT EXISTS (SELECT 1 FROM stored_dim_flags flags WHERE flags.is_current AND $same_flags))

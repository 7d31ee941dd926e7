SELECT * FROM (VALUES
    ('dim_date', (SELECT count(*) FROM $days)),
    ('dim_product', (SELECT count(*) FILTER (is_current) FROM stored_dim_product)),
    ('dim_state', (SELECT count(*) FILTER (is_current) FROM stored_dim_state)),
    ('dim_sale_flags', (SELECT count(*) FILTER (is_current) FROM stored_dim_flags))
) summary(dim, row_count)

WITH counts AS (
    SELECT 'src_sales' AS source_name, count(*) AS row_count, count(DISTINCT order_number) AS key_count FROM src_sales
    UNION ALL SELECT 'src_product', count(*), count(DISTINCT product_id) FROM src_product
    UNION ALL SELECT 'src_state', count(*), count(DISTINCT state_id) FROM src_state
    UNION ALL SELECT 'src_region', count(*), count(DISTINCT region_id) FROM src_region)
SELECT *, (SELECT string_agg(column_name, ',' ORDER BY ordinal_position)
           FROM information_schema.columns WHERE table_name = source_name) AS column_names
FROM counts

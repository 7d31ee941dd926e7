WITH cells AS (
    SELECT 'src_sales' AS table_name, * FROM (UNPIVOT (SELECT columns(*)::VARCHAR FROM src_sales) ON columns(*))
    UNION ALL SELECT 'src_product', * FROM (UNPIVOT (SELECT columns(*)::VARCHAR FROM src_product) ON columns(*))
    UNION ALL SELECT 'src_state', * FROM (UNPIVOT (SELECT columns(*)::VARCHAR FROM src_state) ON columns(*))
    UNION ALL SELECT 'src_region', * FROM (UNPIVOT (SELECT columns(*)::VARCHAR FROM src_region) ON columns(*))),
sizes AS (
    SELECT 'src_sales' AS table_name, count(*) AS row_count FROM src_sales
    UNION ALL SELECT 'src_product', count(*) FROM src_product
    UNION ALL SELECT 'src_state', count(*) FROM src_state
    UNION ALL SELECT 'src_region', count(*) FROM src_region),
frequencies AS (SELECT table_name, name AS column_name, value, count(*) AS frequency FROM cells GROUP BY ALL)
SELECT table_name, column_name, row_count, (row_count - coalesce(sum(frequency), 0))::BIGINT AS null_count,
       count(value) AS distinct_count, coalesce(max(frequency), 0) AS top_count,
       if(data_type = 'VARCHAR', sum(if(trim(value, ' ') = '', frequency, 0)), NULL)::BIGINT AS blank_count,
       if(data_type = 'VARCHAR', max(length(value)), NULL)::INT AS max_length
FROM information_schema.columns JOIN sizes USING (table_name) LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name, row_count, data_type

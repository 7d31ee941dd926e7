WITH versions AS (
    SELECT 'dim_product' AS table_name, is_current, start_date FROM $loaded_products
    UNION ALL SELECT 'dim_state', is_current, start_date FROM $loaded_states
    UNION ALL SELECT 'dim_sale_flags', is_current, start_date FROM $loaded_flags)
SELECT table_name, count(start_date) AS total_rows, count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (start_date = '2023-02-01 00:00:00') AS first_load_rows,
       count(*) FILTER (start_date = '2023-02-02 00:00:00') AS second_load_rows, NULL::DECIMAL(28, 2) AS net_amount
FROM (SELECT unnest(['dim_product', 'dim_state', 'dim_sale_flags']) AS table_name) LEFT JOIN versions USING (table_name)
GROUP BY table_name
UNION ALL SELECT 'dim_date', count(*), NULL, NULL, NULL, NULL FROM $days
UNION ALL SELECT 'fact_sales', count(*), NULL, NULL, NULL, $net_total FROM $refreshed_facts

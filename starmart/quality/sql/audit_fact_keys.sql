WITH facts AS (SELECT * FROM $matched_sales WHERE in_calendar),
pointers(foreign_key, key, points_to) AS (
    SELECT 'order_date_key', order_date_key, 'current' FROM facts
    UNION ALL SELECT 'ship_date_key', ship_date_key,
        CASE WHEN ship_date IS NULL THEN 'none' WHEN year(ship_date) BETWEEN 2018 AND 2022 THEN 'current'
             ELSE 'missing' END FROM facts
    UNION ALL SELECT 'product_key', product_key, if(is_current, 'current', 'closed')
        FROM facts JOIN $loaded_products USING (product_key)
    UNION ALL SELECT 'state_key', state_key, if(is_current, 'current', 'closed')
        FROM facts JOIN $loaded_states USING (state_key)
    UNION ALL SELECT 'flags_key', flags_key, 'current' FROM facts)
SELECT foreign_key, points_to, count(DISTINCT key) AS key_count, count(*) AS fact_count FROM pointers GROUP BY ALL

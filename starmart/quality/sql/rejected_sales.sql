SELECT * FROM (
    SELECT $sale_columns,
           NOT EXISTS (SELECT 1 FROM stored_dim_product WHERE is_current AND product_id_nk = product_id) AS no_product,
           NOT EXISTS (SELECT 1 FROM stored_dim_state WHERE is_current AND state_id_nk = customer_state_id) AS no_state,
           NOT EXISTS (SELECT 1 FROM stored_dim_flags flags WHERE is_current AND $same_flags) AS no_flags,
           NOT in_calendar AS no_order_date
    FROM $sales sale)
WHERE no_product OR no_state OR no_flags OR no_order_date

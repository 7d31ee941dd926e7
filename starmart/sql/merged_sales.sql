(SELECT *, $derived_sale_columns FROM (
     SELECT $sale_columns, NULL::BIGINT AS last_change_id
     FROM src_sales ANTI JOIN order_changes USING (order_number, product_id)
     UNION ALL
     SELECT $sale_columns, change_id FROM $latest_order_changes WHERE change_type <> 'D'))

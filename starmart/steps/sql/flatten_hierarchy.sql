SELECT *, (SELECT count(*) FROM src_sales WHERE customer_state_id = state_id) AS sale_count
FROM src_state JOIN src_region USING (region_id)

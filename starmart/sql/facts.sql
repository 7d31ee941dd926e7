(SELECT * FROM $sales
 JOIN src_product USING (product_id)
 JOIN src_state ON state_id = customer_state_id
 JOIN src_region USING (region_id)
 WHERE in_calendar)

(SELECT DISTINCT order_number, product_id FROM src_sales WHERE product_id IS NOT NULL)

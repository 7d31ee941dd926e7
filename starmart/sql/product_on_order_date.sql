(SELECT * FROM (SELECT DISTINCT product_id, order_date FROM src_sales)
 JOIN stored_dim_product ON product_id_nk = product_id AND start_date <= order_date AND order_date < end_date
 QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY start_date DESC, product_key DESC) = 1)

(SELECT * FROM order_changes
 QUALIFY row_number() OVER (PARTITION BY order_number, product_id ORDER BY changed_at DESC, change_id DESC) = 1)

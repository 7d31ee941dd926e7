SELECT *, if(product_id IN (SELECT product_id FROM product_changes WHERE change_type <> 'D'),
             'released', 'waiting') AS status
FROM src_sales ANTI JOIN src_product USING (product_id)
WHERE product_id IS NOT NULL

SELECT sale.product_id AS product_id_nk, product.product_id IS NOT NULL AS is_resolved, $product_attributes,
       count(*) AS sale_count, min(order_date) AS first_order_date
FROM src_sales sale LEFT JOIN src_product product ON product.product_id = sale.product_id
WHERE sale.product_id IS NOT NULL
  AND sale.product_id NOT IN (SELECT product_id_nk FROM stored_dim_product WHERE is_current)
GROUP BY ALL

SELECT product_key, product_id_nk, product_name, start_date, '2023-02-01 00:00:00' AS end_date,
       count(order_number) AS sale_count, max(order_date) AS last_order_date
FROM (SELECT $readable FROM stored_dim_product) LEFT JOIN src_sales ON product_id = product_id_nk
WHERE is_current AND product_id_nk NOT IN (SELECT product_id FROM src_product)
GROUP BY ALL

WITH present AS (
    SELECT * FROM stored_dim_product WHERE is_current
    QUALIFY product_key = max(product_key) OVER (PARTITION BY product_id_nk))
SELECT order_year, past.product_category AS category_then, present.product_category AS category_now,
       count(*) AS sale_count, count(*) FILTER (past.product_key <> present.product_key) AS moved_count,
       $net_total AS net_amount
FROM $sales JOIN $product_on_order_date past USING (product_id, order_date) JOIN present USING (product_id_nk)
WHERE in_calendar GROUP BY ALL

SELECT order_number, product_id, count(*) AS occurrences, count(DISTINCT row($sale_columns)) AS variants
FROM src_sales GROUP BY order_number, product_id HAVING occurrences > 1

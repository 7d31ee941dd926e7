SELECT order_date AS date, count(*) AS sale_count, isodow(order_date) >= 6 AS is_weekend
FROM src_sales WHERE order_date IS NOT NULL GROUP BY order_date

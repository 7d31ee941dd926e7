SELECT $calendar_columns FROM (SELECT DISTINCT order_date AS date FROM src_sales WHERE order_date IS NOT NULL)

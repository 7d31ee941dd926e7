(SELECT *, (SELECT count(*) FROM src_sales WHERE order_date = date) AS sale_count FROM $calendar)

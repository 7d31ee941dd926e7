SELECT date, count(*) AS sale_count, week_of_year
FROM (SELECT $calendar_columns FROM (SELECT order_date AS date FROM src_sales WHERE order_date IS NOT NULL))
GROUP BY ALL

WITH years AS (
    SELECT year(order_date) AS number FROM src_sales
    UNION SELECT year(ship_date) FROM src_sales
    UNION SELECT * FROM range(2018, 2023))
SELECT $calendar_columns, year(date) NOT BETWEEN 2018 AND 2022 AS is_added
FROM (SELECT unnest(generate_series(make_date(number, 1, 1), make_date(number, 12, 31), INTERVAL 1 DAY))::DATE AS date
      FROM years)

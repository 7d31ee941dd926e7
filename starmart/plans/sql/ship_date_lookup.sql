SELECT order_number, product_id, order_date_key, dayname(order_date) AS order_day_name, ship_date_key,
       date AS ship_calendar_date, day_name AS ship_day_name, week_of_year AS ship_week, is_weekend AS ship_is_weekend
FROM $sales LEFT JOIN $calendar ON date = ship_date
WHERE in_calendar

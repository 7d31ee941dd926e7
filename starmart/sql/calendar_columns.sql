strftime(date, '%Y%m%d')::INT AS date_key, date, year(date)::INT AS year, quarter(date)::INT AS quarter,
month(date)::INT AS month, day(date)::INT AS day, monthname(date) AS month_name, dayname(date) AS day_name,
strftime(date, '%U')::INT - strftime(date_trunc('year', date), '%U')::INT + 1 AS week_of_year,
isodow(date) >= 6 AS is_weekend

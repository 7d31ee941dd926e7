quantity * unit_price::DECIMAL(28, 2) AS gross,
quantity * unit_price::DECIMAL(28, 2) - discount_amount AS net,
coalesce(discount_amount > 0, false) AS has_discount,
promotion_code IS NOT NULL AS is_promo,
strftime(order_date, '%Y%m%d')::INT AS order_date_key,
strftime(ship_date, '%Y%m%d')::INT AS ship_date_key,
strftime(order_date, '%Y%m')::INT AS order_month,
year(order_date)::INT AS order_year,
coalesce(year(order_date) BETWEEN 2018 AND 2022, false) AS in_calendar

order_number, order_date_key, ship_date_key, product_key, state_key, flags_key, quantity, unit_price,
discount_amount, gross::DECIMAL(18, 2) AS gross_amount, net::DECIMAL(18, 2) AS net_amount

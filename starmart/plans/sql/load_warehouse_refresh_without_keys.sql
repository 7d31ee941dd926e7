SELECT order_number, order_date_key, ship_date_key, quantity, unit_price, discount_amount,
       gross::DECIMAL(18, 2) AS gross_amount, net::DECIMAL(18, 2) AS net_amount,
       product_id_nk, product_start, state_id_nk, state_start, promotion_code, has_discount
FROM $refreshed_facts

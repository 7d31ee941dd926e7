order_number, order_date, ship_date, product_id, customer_state_id, quantity, unit_price, discount_amount,
promotion_code

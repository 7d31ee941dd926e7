SELECT order_number, order_date_key, ship_date_key, quantity, unit_price, discount_amount,
       gross::DECIMAL(18, 2) AS gross_amount, net::DECIMAL(18, 2) AS net_amount, product_id AS product_id_nk,
       product_sku, state_id AS state_id_nk, region_name, promotion_code, has_discount, is_promo
FROM $facts

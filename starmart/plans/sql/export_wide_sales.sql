SELECT order_year, month(order_date)::INT AS order_month, $sale_columns, isodow(order_date) >= 6 AS is_weekend,
       product_sku, product_name, product_category, item_group, state_name, region_name, has_discount, is_promo,
       gross::DECIMAL(18, 2) AS gross_amount, net::DECIMAL(18, 2) AS net_amount
FROM $facts

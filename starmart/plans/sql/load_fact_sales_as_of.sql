WITH state_on_order_date AS (
    SELECT * FROM (SELECT DISTINCT customer_state_id, order_date FROM src_sales)
    JOIN stored_dim_state ON state_id_nk = customer_state_id AND start_date <= order_date AND order_date < end_date
    QUALIFY row_number() OVER (PARTITION BY customer_state_id, order_date ORDER BY start_date DESC, state_key DESC) = 1)
SELECT order_number, order_date_key, ship_date_key, product_id, product_key, retail_price AS list_price,
       customer_state_id, state_key, region_id, quantity, unit_price, discount_amount,
       gross::DECIMAL(18, 2) AS gross_amount, net::DECIMAL(18, 2) AS net_amount
FROM $sales
LEFT JOIN $product_on_order_date USING (product_id, order_date)
LEFT JOIN state_on_order_date USING (customer_state_id, order_date)
WHERE in_calendar

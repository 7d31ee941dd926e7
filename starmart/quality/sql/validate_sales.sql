WITH failures AS (
    SELECT order_number, unnest([
        if(order_date IS NULL, 'order_date_missing', NULL),
        if(ship_date < order_date, 'ship_before_order', NULL),
        if(quantity > 0, NULL, 'quantity_not_positive'),
        if(unit_price > 0, NULL, 'price_not_positive'),
        if(discount_amount IS NULL, 'discount_missing', NULL),
        if(discount_amount < 0, 'discount_negative', NULL),
        if(discount_amount > gross, 'discount_above_gross', NULL),
        if(product_id IN (SELECT product_id FROM src_product), NULL, 'unknown_product'),
        if(customer_state_id IN (SELECT state_id FROM src_state), NULL, 'unknown_state')]) AS rule_name
    FROM $sales),
rules AS (
    SELECT unnest(['order_date_missing', 'ship_before_order', 'quantity_not_positive', 'price_not_positive',
                   'discount_missing', 'discount_negative', 'discount_above_gross', 'unknown_product',
                   'unknown_state']) AS rule_name)
SELECT rule_name, (SELECT count(*) FROM src_sales) AS checked_rows,
       count(order_number) AS failed_rows, count(DISTINCT order_number) AS failed_orders
FROM rules LEFT JOIN failures USING (rule_name) GROUP BY rule_name

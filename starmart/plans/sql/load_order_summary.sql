SELECT order_number, min(order_date) AS order_date, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       $unit_total AS units, $gross_total AS gross_amount, $net_total AS net_amount,
       min(ship_date) AS first_ship_date, max(ship_date) AS last_ship_date,
       CASE count(ship_date) WHEN count(*) THEN 'shipped' WHEN 0 THEN 'open' ELSE 'partial' END AS status,
       if(count(ship_date) = count(*), max(ship_date) - min(order_date), NULL)::INT AS days_to_complete
FROM $facts GROUP BY order_number

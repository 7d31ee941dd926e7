SELECT *, (sum(units) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS units_7d,
       (sum(units) OVER (by_day RANGE INTERVAL 27 DAY PRECEDING))::BIGINT AS units_28d,
       (sum(net_amount) OVER (by_day RANGE INTERVAL 27 DAY PRECEDING))::DECIMAL(28, 2) AS net_28d,
       (order_date - lag(order_date) OVER by_day)::INT AS days_since_previous
FROM (SELECT product_id, order_date, $unit_total AS units, $net_total AS net_amount FROM $facts GROUP BY ALL)
WINDOW by_day AS (PARTITION BY product_id ORDER BY order_date)

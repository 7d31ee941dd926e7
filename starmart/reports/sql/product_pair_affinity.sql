WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM $basket_items)
SELECT *, pair_orders / a_orders AS confidence,
       pair_orders * (SELECT count(DISTINCT order_number) FROM items) / (a_orders * b_orders) AS lift
FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
             a.orders AS a_orders, b.orders AS b_orders
      FROM items a JOIN items b ON a.order_number = b.order_number AND a.product_id < b.product_id
      GROUP BY ALL HAVING pair_orders >= 3)

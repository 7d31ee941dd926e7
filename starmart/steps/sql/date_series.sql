SELECT unnest(generate_series(least(min(order_date), DATE '2018-01-01'), greatest(max(order_date), DATE '2022-12-31'),
                              INTERVAL 1 DAY))::DATE AS date
FROM src_sales

strftime(opened, '%Y-%m-%d %H:%M:%S') AS start_date,
coalesce(strftime(lead(opened) OVER (PARTITION BY product_id ORDER BY opened), '%Y-%m-%d %H:%M:%S'),
         '9999-12-31 00:00:00') AS end_date,
lead(opened) OVER (PARTITION BY product_id ORDER BY opened) IS NULL AS is_current

SELECT order_year, region_id,
       (row_number() OVER (PARTITION BY order_year, region_id ORDER BY net_amount DESC, product_id))::INT AS sales_rank,
       product_id, product_name, units, net_amount
FROM (SELECT order_year, region_id, product_id, product_name, $unit_total AS units, $net_total AS net_amount
      FROM $facts GROUP BY ALL)
QUALIFY sales_rank <= 10

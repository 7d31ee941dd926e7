SELECT grouping(order_year, region_id, product_category)::INT AS rolled_up, order_year, region_id, product_category,
       count(*) AS fact_count, count(DISTINCT order_number) AS order_count, $unit_total AS units,
       $gross_total AS gross_amount, $net_total AS net_amount
FROM $facts GROUP BY CUBE (order_year, region_id, product_category) HAVING fact_count > 0

SELECT order_month, product_id, count(*) AS sale_count, $unit_total AS units, $net_total AS net_amount
FROM $merged_sales GROUP BY ALL

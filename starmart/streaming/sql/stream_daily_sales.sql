SELECT order_date, region_id, count(*) AS fact_count, count(*) FILTER (recorded_at::DATE > order_date) AS late_count,
       $unit_total AS units, $net_total AS net_amount
FROM $facts GROUP BY ALL

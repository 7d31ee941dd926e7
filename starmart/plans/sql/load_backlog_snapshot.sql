WITH open_days AS (
    SELECT region_id, order_date, quantity, gross,
           unnest(range(order_date, least(ship_date, DATE '2023-01-01'), INTERVAL 1 DAY))::DATE AS date
    FROM $facts),
every_day AS (SELECT region_id, unnest((SELECT list(date) FROM $days)) AS date FROM src_region)
SELECT date AS snapshot_date, region_id, count(order_date) AS open_lines,
       count(*) FILTER (date - order_date > 14) AS overdue_lines, $unit_total AS open_units, $gross_total AS open_gross
FROM every_day LEFT JOIN open_days USING (region_id, date)
GROUP BY ALL

SELECT order_month,
       order_month IN (SELECT order_month FROM $sales WHERE in_calendar AND recorded_at >= '2023-01-01') AS reloaded,
       count(*) FILTER (recorded_at < '2023-01-01') AS rows_before, count(recorded_at) AS rows_after,
       $net_total AS net_amount
FROM (SELECT DISTINCT strftime(date, '%Y%m')::INT AS order_month FROM $days)
LEFT JOIN $matched_sales USING (order_month)
GROUP BY order_month

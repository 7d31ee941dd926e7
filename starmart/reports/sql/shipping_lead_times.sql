WITH leads AS (
    SELECT *, if(ship_date BETWEEN order_date AND DATE '2022-12-31',
                 len(list_filter(generate_series(order_date + 1, ship_date, INTERVAL 1 DAY), lambda d: isodow(d) <= 5)),
                 NULL)::INT AS days
    FROM $facts)
SELECT region_id, order_month, count(*) AS fact_count, count(*) - count(ship_date) AS unshipped_count,
       count(days) AS timed_count, avg(days) AS mean_days,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_days,
       list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10] AS p90_days
FROM leads GROUP BY region_id, order_month

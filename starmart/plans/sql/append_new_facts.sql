SELECT CASE WHEN recorded_at < '2022-11-01' THEN 1 WHEN recorded_at < '2022-12-01' THEN 2
            WHEN recorded_at < '2023-01-01' THEN 3 ELSE 4 END AS run_number,
       order_month, count(*) AS fact_count, $net_total AS net_amount
FROM $matched_sales WHERE in_calendar GROUP BY ALL

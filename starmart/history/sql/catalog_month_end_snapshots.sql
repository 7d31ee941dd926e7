WITH instants AS (
    SELECT date AS month_end, date + TIME '23:59:59' AS instant FROM $days WHERE date = last_day(date)),
valid AS (
    SELECT * FROM instants JOIN stored_dim_product ON start_date <= instant AND instant < end_date
    QUALIFY row_number() OVER (PARTITION BY month_end, product_id_nk ORDER BY start_date DESC, product_key DESC) = 1)
SELECT month_end, product_category, count(*) AS product_count,
       count(*) FILTER (start_date >= date_trunc('month', month_end)) AS new_version_count,
       min(retail_price) AS min_price, max(retail_price) AS max_price, avg(retail_price) AS mean_price
FROM valid GROUP BY ALL

SELECT $sale_columns, min(recorded_at) AS first_recorded_at, count(*) AS copies FROM src_sales GROUP BY ALL

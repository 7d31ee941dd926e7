WITH counted AS (
    SELECT order_month, gross, in_calendar,
           (SELECT count(*) FROM stored_dim_product WHERE is_current AND product_id_nk = product_id)
           * (SELECT count(*) FROM stored_dim_state WHERE is_current AND state_id_nk = customer_state_id)
           * (SELECT count(*) FROM stored_dim_flags flags WHERE is_current AND $same_flags) AS staged
    FROM $sales sale)
SELECT order_month, count(*) AS source_rows, sum(staged)::BIGINT AS staged_rows, sum(loaded)::BIGINT AS fact_rows,
       count(*) FILTER (loaded = 0) AS dropped_rows, sum(greatest(loaded - 1, 0))::BIGINT AS extra_rows,
       $gross_total AS source_gross, coalesce(sum(gross * staged), 0)::DECIMAL(28, 2) AS staged_gross,
       coalesce(sum(gross * loaded), 0)::DECIMAL(28, 2) AS fact_gross
FROM (SELECT *, if(in_calendar, staged, 0) AS loaded FROM counted) GROUP BY order_month

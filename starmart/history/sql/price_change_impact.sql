WITH changes AS (
    SELECT product_key, product_id_nk, start_date::DATE AS change_date,
           lag(retail_price) OVER (PARTITION BY product_id_nk ORDER BY start_date, product_key) AS old_price,
           retail_price AS new_price
    FROM stored_dim_product QUALIFY old_price <> new_price)
SELECT changes.*,
       coalesce(sum(quantity) FILTER (order_date < change_date), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (order_date >= change_date), 0)::BIGINT AS units_after,
       coalesce(sum(net) FILTER (order_date < change_date), 0)::DECIMAL(28, 2) AS net_before,
       coalesce(sum(net) FILTER (order_date >= change_date), 0)::DECIMAL(28, 2) AS net_after
FROM changes LEFT JOIN $sales ON product_id = product_id_nk AND order_date BETWEEN change_date - 28 AND change_date + 27
GROUP BY ALL

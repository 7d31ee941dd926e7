WITH judged AS (
    SELECT *, CASE WHEN start_date > '2022-07-01' THEN 'removed'
                   WHEN end_date > '2022-07-01' AND end_date < '9999-12-31' THEN 'reopened' ELSE 'kept' END AS action,
           CASE action WHEN 'kept' THEN is_current WHEN 'reopened' THEN true END AS is_live
    FROM (SELECT 'dim_product' AS dim, product_key AS surrogate_key, * FROM stored_dim_product
          UNION ALL BY NAME SELECT 'dim_state' AS dim, state_key AS surrogate_key, * FROM stored_dim_state
          UNION ALL BY NAME SELECT 'dim_sale_flags' AS dim, flags_key AS surrogate_key, * FROM stored_dim_flags)),
pointers AS (
    SELECT unnest([product.dim, state.dim, flags.dim]) AS dim,
           unnest([product.surrogate_key, state.surrogate_key, flags.surrogate_key]) AS surrogate_key, order_number, net
    FROM $sales sale, judged product, judged state, judged flags
    WHERE in_calendar AND recorded_at <= '2022-07-01' AND product.is_live AND state.is_live AND flags.is_live
      AND product.product_id_nk = product_id AND state.state_id_nk = customer_state_id AND $same_flags)
SELECT dim, surrogate_key, action, is_live AS is_current, count(order_number) AS fact_count, $net_total AS net_amount
FROM judged LEFT JOIN pointers USING (dim, surrogate_key)
GROUP BY ALL

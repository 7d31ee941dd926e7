WITH folded_sales AS (SELECT *, lower(rtrim(promotion_code, ' ')) AS folded_code FROM $sales),
stored AS (
    SELECT flags_key AS stored_key, promotion_code, lower(rtrim(promotion_code, ' ')) AS folded_code, has_discount,
           is_promo, is_current
    FROM stored_dim_flags),
flags AS (
    FROM stored
    UNION ALL
    SELECT NULL, min(promotion_code), folded_code, has_discount, is_promo, true FROM folded_sales sale
    WHERE NOT EXISTS (SELECT 1 FROM stored WHERE is_current AND folded_code IS NOT DISTINCT FROM sale.folded_code
                                             AND has_discount = sale.has_discount AND is_promo = sale.is_promo)
    GROUP BY folded_code, has_discount, is_promo),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY folded_code, has_discount, is_promo
                                 ORDER BY is_current DESC, stored_key DESC) AS place
    FROM flags),
facts AS (
    SELECT sale.*, 1 AS place FROM folded_sales sale, $loaded_products product, $loaded_states state
    WHERE in_calendar AND product.is_current AND state.is_current
      AND product_id_nk = product_id AND state_id_nk = customer_state_id)
SELECT ranked.* EXCLUDE (place), count(facts.place) AS fact_count, $net_total AS net_amount
FROM ranked LEFT JOIN facts
  ON ranked.place = facts.place AND ranked.folded_code IS NOT DISTINCT FROM facts.folded_code
 AND ranked.has_discount = facts.has_discount AND ranked.is_promo = facts.is_promo
GROUP BY ALL

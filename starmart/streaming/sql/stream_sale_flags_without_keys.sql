SELECT promotion_code, has_discount, is_promo,
       (SELECT max(flags_key) FROM stored_dim_flags flags WHERE is_current AND $same_flags) AS stored_key,
       sale_count, first_recorded_at, last_recorded_at
FROM (SELECT promotion_code, has_discount, is_promo, count(*) AS sale_count,
             min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
      FROM $sales GROUP BY ALL) sale

SELECT sale.*, flags_key
FROM (SELECT $sale_columns, has_discount, is_promo FROM $sales) sale JOIN stored_dim_flags flags ON $same_flags
WHERE is_current

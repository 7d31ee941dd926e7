SELECT $sale_columns, has_discount, is_promo, lower(rtrim(promotion_code, ' ')) AS folded_code FROM $sales

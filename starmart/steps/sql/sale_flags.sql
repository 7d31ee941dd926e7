SELECT $sale_columns, has_discount, is_promo FROM $sales

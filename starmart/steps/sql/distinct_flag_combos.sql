SELECT DISTINCT promotion_code, has_discount, is_promo FROM $sales

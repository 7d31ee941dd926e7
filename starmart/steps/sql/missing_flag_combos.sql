SELECT promotion_code, has_discount, is_promo FROM $loaded_flags WHERE action = 'added'

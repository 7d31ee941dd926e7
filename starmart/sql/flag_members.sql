(SELECT promotion_code, has_discount, is_promo, $md5_of_hash_text AS hash_diff
 FROM (SELECT DISTINCT promotion_code, has_discount, is_promo,
              concat('|', coalesce(promotion_code, '<NULL>'), '|', has_discount::INT, '|', is_promo::INT) AS hash_text
       FROM $sales))

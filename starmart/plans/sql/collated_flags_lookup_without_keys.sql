SELECT lower(rtrim(promotion_code, ' ')) AS folded_code, has_discount, is_promo,
       count(*) AS sale_count, count(DISTINCT promotion_code) AS spellings
FROM $sales GROUP BY ALL

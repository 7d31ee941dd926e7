(flags.promotion_code IS NOT DISTINCT FROM sale.promotion_code
 AND flags.has_discount = sale.has_discount AND flags.is_promo = sale.is_promo)

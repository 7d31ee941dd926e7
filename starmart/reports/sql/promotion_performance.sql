SELECT *, if(gross_amount > 0, discount_amount::DOUBLE / gross_amount::DOUBLE, NULL) AS discount_rate
FROM (SELECT promotion_code, has_discount, is_promo, count(*) AS fact_count,
             count(DISTINCT order_number) AS order_count,
             count(DISTINCT state_id) AS state_count, min(order_date) AS first_date, max(order_date) AS last_date,
             $gross_total AS gross_amount, coalesce(sum(discount_amount), 0)::DECIMAL(28, 2) AS discount_amount,
             $net_total AS net_amount
      FROM $facts GROUP BY ALL)

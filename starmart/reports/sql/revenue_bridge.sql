-- Amounts are in cents until the end.
WITH yearly AS (
    SELECT order_year, product_id, product_category, sum(quantity) AS q, (100 * sum(gross))::HUGEINT AS g,
           (100 * sum(discount_amount))::HUGEINT AS d
    FROM $facts WHERE net IS NOT NULL GROUP BY ALL),
paired AS (
    SELECT coalesce(new.order_year, old.order_year + 1) AS year,
           coalesce(new.product_category, old.product_category) AS category,
           old.q AS q0, old.g AS g0, old.d AS d0, new.q AS q1, new.g AS g1, new.d AS d1,
           coalesce(q0 > 0 AND q1 > 0, false) AS stays,
           sign(q1 * g0) * ((2 * abs(q1 * g0) + q0) // nullif(2 * q0, 0)) AS b
    FROM yearly old FULL JOIN yearly new ON old.product_id = new.product_id AND old.order_year + 1 = new.order_year),
effects AS (
    SELECT year, category, sum(g0 - d0) AS prior_net, sum(g1 - d1) AS net_amount,
           sum(q1 - q0) FILTER (stays) * sum(g0) FILTER (stays) AS grown, sum(q0) FILTER (stays) AS units,
           sign(grown) * ((2 * abs(grown) + units) // (2 * units)) AS volume_effect,
           sum(b - g0) FILTER (stays) - volume_effect AS mix_effect, sum(g1 - b) FILTER (stays) AS price_effect,
           sum(d0 - d1) FILTER (stays) AS discount_effect, sum(g1 - d1) FILTER (NOT stays) AS new_effect,
           sum(d0 - g0) FILTER (NOT stays) AS lost_effect
    FROM paired WHERE year BETWEEN 2019 AND 2022 GROUP BY year, category)
SELECT year AS order_year, category AS product_category,
       (coalesce(COLUMNS('prior_net|net_amount|.*_effect'), 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS '\0'
FROM effects

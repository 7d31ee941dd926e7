WITH facts AS $facts,
every_month AS (
    SELECT product_category, unnest((SELECT list(DISTINCT strftime(date, '%Y%m')::INT) FROM $days)) AS order_month
    FROM (SELECT DISTINCT product_category FROM facts)),
monthly AS (
    SELECT every_month.*, $net_total AS net_amount FROM every_month
    LEFT JOIN facts ON facts.order_month = every_month.order_month
                   AND facts.product_category IS NOT DISTINCT FROM every_month.product_category
    GROUP BY ALL)
SELECT *,
       (sum(net_amount) OVER (PARTITION BY product_category, order_month // 100 ORDER BY order_month))
           ::DECIMAL(28, 2) AS ytd_net,
       lag(net_amount) OVER (PARTITION BY product_category, order_month % 100 ORDER BY order_month) AS prior_year_net,
       if(prior_year_net > 0, net_amount::DOUBLE / prior_year_net::DOUBLE, NULL) AS growth_factor
FROM monthly

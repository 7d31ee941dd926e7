SELECT *, (rank() OVER (PARTITION BY order_year, week_of_year, region_id ORDER BY net_amount DESC))::INT AS region_rank
FROM (SELECT order_year, week_of_year, state_id, region_id, count(*) AS fact_count,
             count(DISTINCT order_number) AS order_count, $net_total AS net_amount,
             coalesce(sum(net) FILTER (is_weekend), 0)::DECIMAL(28, 2) AS weekend_net
      FROM $facts JOIN $calendar ON date = order_date GROUP BY ALL)

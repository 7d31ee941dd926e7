WITH totals AS (
    SELECT product_id, $net_total AS net_amount, greatest(net_amount, 0) AS revenue
    FROM src_product LEFT JOIN $facts USING (product_id) GROUP BY product_id),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(revenue) OVER best_first AS running,
           sum(revenue) OVER () AS overall
    FROM totals WINDOW best_first AS (ORDER BY net_amount DESC, product_id))
SELECT product_id, net_amount, sales_rank, running::DECIMAL(28, 2) AS running_revenue,
       CASE WHEN revenue > 0 AND running - revenue < 0.80 * overall THEN 'A'
            WHEN revenue > 0 AND running - revenue < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked

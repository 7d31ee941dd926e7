WITH lines AS (SELECT *, change_type <> 'D' AS is_live, $derived_sale_columns FROM $latest_order_changes),
feed AS (
    SELECT order_number, count(DISTINCT change_id) AS change_count, max(changed_at) AS last_changed_at
    FROM order_changes GROUP BY order_number)
SELECT feed.*, count(*) FILTER (is_live) AS live_lines, count(*) FILTER (NOT is_live) AS deleted_lines,
       count(*) FILTER (is_live AND ship_date IS NULL) AS unshipped_lines,
       coalesce(sum(net) FILTER (is_live), 0)::DECIMAL(28, 2) AS net_amount
FROM feed JOIN lines USING (order_number) GROUP BY ALL

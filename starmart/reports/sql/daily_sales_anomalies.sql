WITH facts AS $facts,
every_day AS (
    SELECT state_id, unnest((SELECT list(date) FROM $days)) AS order_date FROM (SELECT DISTINCT state_id FROM facts)),
counts AS (
    SELECT state_id, order_date, count(DISTINCT order_number) AS order_count
    FROM every_day LEFT JOIN facts USING (state_id, order_date) GROUP BY ALL),
history AS (
    SELECT *, list(order_count::DOUBLE) OVER (
        PARTITION BY state_id, isodow(order_date) ORDER BY order_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS earlier
    FROM counts),
levels AS (SELECT *, list_median(earlier) AS baseline FROM history WHERE order_date >= '2018-02-26')
SELECT state_id, order_date, order_count, baseline,
       list_median(list_transform(earlier, lambda count: abs(count - baseline))) AS spread,
       (order_count - baseline) / greatest(spread, sqrt(baseline), 1) AS score
FROM levels WHERE abs(score) > 4

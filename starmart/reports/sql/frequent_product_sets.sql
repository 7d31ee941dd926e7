WITH RECURSIVE items AS $basket_items,
support AS (SELECT greatest(5, (count(DISTINCT order_number) + 1999) // 2000) AS orders FROM items),
occurrences(order_number, ids, order_count) AS (
    SELECT order_number, [product_id], count(*) OVER (PARTITION BY product_id) FROM items
    UNION ALL
    SELECT order_number, list_append(ids, product_id), count(*) OVER (PARTITION BY ids, product_id)
    FROM occurrences JOIN items USING (order_number)
    WHERE product_id > ids[-1] AND order_count >= (SELECT orders FROM support))
SELECT DISTINCT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, order_count
FROM occurrences WHERE len(ids) > 1 AND order_count >= (SELECT orders FROM support)

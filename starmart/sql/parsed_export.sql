(WITH split AS (
    SELECT line_id, file_name,
           list_transform(string_split(line_text, chr(9)), lambda part: nullif(trim(part, ' '), '')) AS f
    FROM sales_export WHERE line_text <> ''),
judged AS (
    SELECT line_id, file_name, f, CASE
        WHEN len(f) <> 9 THEN 'field_count'
        WHEN f[1] IS NULL THEN 'order_number'
        WHEN list_bool_or(list_transform(f[2:3], lambda part: part IS NOT NULL AND (
            NOT regexp_full_match(part, '\d{4}-\d\d-\d\d') OR part LIKE '0000%' OR try_cast(part AS DATE) IS NULL)))
            THEN 'date'
        WHEN list_bool_or(list_transform(f[4:6], lambda part: part IS NOT NULL AND (
            NOT regexp_full_match(part, '-?\d+') OR try_cast(part AS BIGINT) IS NULL)))
            OR (f[6] IS NOT NULL AND try_cast(f[6] AS INT) IS NULL) THEN 'integer'
        WHEN list_bool_or(list_transform(f[7:8], lambda part: NOT regexp_full_match(part, '-?\d{1,16}(\.\d\d?)?')))
            THEN 'amount'
        END AS reject_reason
    FROM split WHERE f[1] IS DISTINCT FROM 'order_number')
SELECT line_id, file_name, reject_reason, f[1] AS order_number, f[2]::DATE AS order_date, f[3]::DATE AS ship_date,
       f[4]::BIGINT AS product_id, f[5]::BIGINT AS customer_state_id, f[6]::INT AS quantity,
       f[7]::DECIMAL(18, 2) AS unit_price, f[8]::DECIMAL(18, 2) AS discount_amount, f[9] AS promotion_code
FROM (SELECT * REPLACE (if(reject_reason IS NULL, f, NULL) AS f) FROM judged))

WITH checked AS (
    SELECT product_key, product_id_nk, [
        if(start_date > lag(end_date) OVER history, 'gap', NULL),
        if(start_date < lag(end_date) OVER history, 'overlap', NULL),
        if(hash_diff = lag(hash_diff) OVER history, 'redundant', NULL),
        if(end_date <= start_date, 'no_length', NULL),
        if(is_current AND lead(product_key) OVER history IS NOT NULL, 'stale_current', NULL),
        if(lead(product_key) OVER history IS NULL AND NOT bool_or(is_current) OVER (PARTITION BY product_id_nk),
           'no_current', NULL),
        if(is_current <> (end_date = '9999-12-31'), 'flag_mismatch', NULL),
        if(lower(hex(hash_diff)) <> $md5_of_hash_text, 'hash_mismatch', NULL)] AS problems
    FROM (SELECT *, $product_hash_text FROM stored_dim_product)
    WINDOW history AS (PARTITION BY product_id_nk ORDER BY start_date, product_key))
SELECT * FROM (SELECT product_key, unnest(problems) AS problem, product_id_nk FROM checked) WHERE problem IS NOT NULL

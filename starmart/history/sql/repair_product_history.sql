WITH leaders AS (
    SELECT * FROM stored_dim_product
    QUALIFY product_key = max(product_key) OVER (PARTITION BY product_id_nk, start_date)),
survivors AS (
    SELECT product_key AS surviving_key, product_id_nk AS product_id, start_date AS opened FROM leaders
    QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff) OVER (PARTITION BY product_id_nk ORDER BY start_date)),
repaired AS (SELECT *, $until_next_version FROM survivors)
SELECT product_key, product_id_nk, surviving_key, repaired.start_date, repaired.end_date, repaired.is_current
FROM stored_dim_product stored ASOF JOIN repaired ON product_id_nk = product_id AND stored.start_date >= opened

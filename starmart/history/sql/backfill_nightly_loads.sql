WITH events AS (
    SELECT *, $md5_of_hash_text AS hash_diff FROM (
        SELECT *, $product_hash_text FROM (SELECT * FROM product_changes UNION ALL BY NAME SELECT * FROM src_product))),
nightly_sources AS (
    SELECT * FROM events
    JOIN generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2023-03-01', INTERVAL 1 DAY) loads(opened)
      ON coalesce(changed_at < opened, true)
    QUALIFY row_number() OVER (
        PARTITION BY product_id, opened ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1),
versions AS (
    SELECT * FROM nightly_sources WHERE change_type IS DISTINCT FROM 'D'
    QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff) OVER (PARTITION BY product_id ORDER BY opened))
SELECT product_id AS product_id_nk, $product_attributes, $until_next_version, hash_diff FROM versions

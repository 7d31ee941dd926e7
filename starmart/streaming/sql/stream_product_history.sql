WITH effective AS (
    SELECT *, changed_at AS opened, $product_hash_text FROM product_changes WHERE change_type <> 'D'
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1),
versions AS (
    SELECT * FROM (SELECT *, $md5_of_hash_text AS hash_diff FROM effective)
    QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff) OVER (PARTITION BY product_id ORDER BY opened))
SELECT change_id, product_id AS product_id_nk, $product_attributes, $until_next_version, hash_diff FROM versions

SELECT product_id_nk, count(*) AS occurrences
FROM stored_dim_product WHERE is_current GROUP BY ALL HAVING occurrences > 1

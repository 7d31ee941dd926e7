* REPLACE (strftime(start_date, '%Y-%m-%d %H:%M:%S') AS start_date,
           strftime(end_date, '%Y-%m-%d %H:%M:%S') AS end_date,
           lower(hex(hash_diff)) AS hash_diff)

'2023-02-01 00:00:00' AS start_date, '9999-12-31 00:00:00' AS end_date, true AS is_current, 'added' AS action

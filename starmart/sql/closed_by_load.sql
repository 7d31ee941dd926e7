* REPLACE (if(action = 'closed', '2023-02-01 00:00:00', end_date) AS end_date,
           is_current AND action = 'kept' AS is_current)

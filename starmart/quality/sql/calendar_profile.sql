SELECT count(*) AS total_rows, min(date) AS min_date, max(date) AS max_date,
       count(*) - count(DISTINCT date_key) AS repeated_keys,
       (SELECT count(*) FROM $sales WHERE NOT in_calendar) AS uncovered_sales
FROM $calendar

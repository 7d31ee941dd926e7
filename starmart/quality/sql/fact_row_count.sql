SELECT count(*) AS total_rows FROM $matched_sales WHERE in_calendar

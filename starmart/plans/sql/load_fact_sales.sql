SELECT $fact_columns FROM $matched_sales WHERE in_calendar

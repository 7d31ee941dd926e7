SELECT $fact_columns, recorded_at FROM $matched_sales WHERE in_calendar

SELECT $sale_columns FROM $sales WHERE in_calendar

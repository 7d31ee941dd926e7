(SELECT $calendar_columns FROM $days)

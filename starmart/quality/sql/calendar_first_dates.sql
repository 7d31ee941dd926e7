SELECT * FROM $counted_calendar ORDER BY date LIMIT 10

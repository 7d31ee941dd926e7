SELECT * FROM $counted_calendar

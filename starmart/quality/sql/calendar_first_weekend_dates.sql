SELECT date, day_name, is_weekend, sale_count FROM $counted_calendar WHERE is_weekend ORDER BY date LIMIT 10

SELECT * EXCLUDE (flags_key, action) FROM $loaded_flags

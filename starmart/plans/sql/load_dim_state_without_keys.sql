SELECT * EXCLUDE (state_key, action) FROM $loaded_states

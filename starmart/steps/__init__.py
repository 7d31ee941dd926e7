"""Individual load steps, each runnable in isolation to trace where a row was modified or dropped."""

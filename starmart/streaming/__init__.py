"""Structured Streaming jobs that keep warehouse tables current. Rows are never dropped for arriving late."""

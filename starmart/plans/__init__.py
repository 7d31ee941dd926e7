"""The jobs that load the warehouse and keep it up to date."""

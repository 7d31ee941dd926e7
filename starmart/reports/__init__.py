"""Sales reports. Each pre-aggregates the facts to reduce data volume before ranking, gap filling or comparison."""

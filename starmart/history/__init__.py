"""Maintenance and analysis of dimension history."""

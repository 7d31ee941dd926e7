"""Tests for the starmart library."""

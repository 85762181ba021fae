"""Staging: the fifteen extracts as typed, cleaned tables, without filtering or deduplication."""

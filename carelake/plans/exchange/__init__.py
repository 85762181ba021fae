"""Exports for other health systems."""

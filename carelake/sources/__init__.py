"""Data I/O: extract schemas, landing tables, CSV files and published layers."""

SELECT *, '1.0' AS data_version FROM snapshot_counters

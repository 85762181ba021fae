"""Dashboard datasets: the metric snapshot, alerts, activity counters and JSON feeds."""

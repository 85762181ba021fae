"""Population health: conditions, risk, costs and facility utilization across all patients."""

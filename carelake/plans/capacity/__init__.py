"""Facility capacity planning: travel distances, weekly occupancy and demand forecasts."""

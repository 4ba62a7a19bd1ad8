"""Spatial analysis of vehicle positions: movement, nearby stops, speed grids, and trip and route shapes."""

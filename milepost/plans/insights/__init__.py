"""Further analyses for dispatchers, road planners and navigation services."""

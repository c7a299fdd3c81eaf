"""sources of the geointake library."""

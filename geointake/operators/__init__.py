"""operators of the geointake library."""

"""streaming of the geointake library."""

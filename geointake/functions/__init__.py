"""functions of the geointake library."""

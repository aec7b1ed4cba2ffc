"""Column expressions: times, grid cells and points, numbers, score rules."""

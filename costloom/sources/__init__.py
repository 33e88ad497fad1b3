"""Reading input tables, and writing scratch and published tables."""

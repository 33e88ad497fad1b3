"""Cost jobs. Each job reads an input directory, composes operators and publishes tables."""

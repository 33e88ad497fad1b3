"""Data quality reports on invalid inputs and rows dropped by the cost pipeline."""

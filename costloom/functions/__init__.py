"""Shared Spark SQL expressions that keep domain definitions consistent across jobs."""

"""Errors that stop a job before it publishes incorrect results."""


class SchemaError(ValueError):
    """A required column is missing from a table or has the wrong data type."""


class IntegrityError(RuntimeError):
    """A job's result failed an integrity check."""


class MissingTableError(LookupError):
    """A table has no committed version in the output directory."""

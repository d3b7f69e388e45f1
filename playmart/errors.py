"""Exceptions that jobs raise for invalid data, as opposed to invalid arguments."""


class DataCheckError(Exception):
    """Raised when a blocking data quality check fails."""

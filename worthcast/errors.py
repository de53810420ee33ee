"""Exceptions raised by jobs."""

from collections.abc import Iterable


class WorthcastError(Exception):
    """Base class for errors in a job's input, configuration or result."""


class MissingInputError(WorthcastError):
    """Required tables or stored artifacts do not exist."""

    def __init__(self, missing: Iterable[str], advice: str = ""):
        self.missing = list(missing)
        super().__init__(f"Missing input: {', '.join(self.missing)}. {advice}".strip())


class MissingColumnsError(WorthcastError):
    """A table is missing required columns."""

    def __init__(self, table: str, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(f"The {table} lacks these columns: {', '.join(self.missing)}")


class TooLargeError(WorthcastError):
    """A table that must stay bounded, such as a model, exceeds its size limit."""


class InvalidModelError(WorthcastError):
    """A stored model is not a valid tree ensemble."""


class ValidationError(WorthcastError):
    """Predictions fail a data quality check."""


class RunInProgressError(WorthcastError):
    """Another run is in progress for the same output location."""

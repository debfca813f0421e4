"""Custom exceptions raised by the library."""


class DataQualityError(ValueError):
    """Raised when the data violates a rule that the job is configured to enforce."""


class NotConvergedError(RuntimeError):
    """Raised when an iterative algorithm reaches its iteration limit without converging."""

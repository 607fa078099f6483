"""Custom exceptions raised by the jobs."""


class DataError(Exception):
    """Base class for non-retryable errors caused by the input data."""


class RejectedInputError(DataError):
    """Strict mode found invalid rows or documents that would otherwise be reported and skipped."""


class MissingTableError(DataError):
    """A warehouse table is missing because the job that writes it has not run yet."""


class BuildFailedError(DataError):
    """A blocking quality check failed."""


class WarehouseBusyError(Exception):
    """A concurrent run holds the warehouse lease or committed first."""

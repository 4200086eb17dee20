"""Exceptions that callers are expected to handle."""


class JobError(RuntimeError):
    """A job aborted deliberately before publishing its output."""


class EmptyListingError(JobError):
    """A folder or listing holds no objects, which usually means that its address is wrong."""


class ConstraintError(JobError):
    """Rows violate the target table's key, schema or month constraints."""


class ConcurrentWriteError(JobError):
    """Another job modified a table between this job's read and write."""

"""Exceptions raised when a job's data fails validation."""


class SchemaMismatchError(ValueError):
    """A table's columns do not match its declared schema."""


class PrimaryKeyViolationError(ValueError):
    """Rows would violate a table's primary key constraint."""


class CheckpointMismatchError(RuntimeError):
    """A stream's checkpoint does not match the one used to write its existing output."""

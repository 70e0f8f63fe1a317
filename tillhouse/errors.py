"""Exceptions raised by jobs. None of them leaves a partially written load visible to readers."""


class TillhouseError(Exception):
    """Base class for errors that jobs raise explicitly."""


class MissingColumnsError(TillhouseError):
    """The input is missing a required column."""


class NoValidRowsError(TillhouseError):
    """No rows passed validation."""


class ConstraintViolation(TillhouseError):
    """The lines would violate a key or length constraint of the normalized tables."""


class ChangedDeliveryError(TillhouseError):
    """A delivery's lines have changed since it was processed, and the job cannot apply the difference."""


class SchemaMismatchError(TillhouseError):
    """A table's stored column types differ from its declared schema."""


class WarehouseNotFoundError(TillhouseError):
    """No published warehouse exists in the given directory."""


class ConcurrentLoadError(TillhouseError):
    """Another load was published after this one started. The job is safe to retry."""


class IncompleteTransferError(TillhouseError):
    """A database table's row count does not match the number of rows sent to it."""

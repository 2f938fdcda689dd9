"""Exceptions raised when a job fails a precondition or data quality check."""


class WarehouseError(Exception):
    """Base class for errors that abort a job to avoid publishing incorrect or incomplete data."""


class InputNotReady(WarehouseError):
    """An upstream partition is missing or not marked complete."""


class DuplicateKeys(WarehouseError):
    """Rows violate a unique key constraint."""


class RowCountMismatch(WarehouseError):
    """An extract's row count does not match its source."""


class SchemaConflict(WarehouseError):
    """Rows or a requested change are incompatible with a table's declared schema."""

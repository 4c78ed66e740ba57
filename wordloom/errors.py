"""Exception types that callers may want to handle separately."""


class SchemaError(ValueError):
    """A dataset is missing a column or has a column of the wrong type."""


class DivergedError(ArithmeticError):
    """Training produced NaN or infinite values."""


class StorageError(RuntimeError):
    """A directory is missing required data or contains data the job must not overwrite."""

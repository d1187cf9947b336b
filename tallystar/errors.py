"""Exceptions that abort a job before it publishes any output."""


class SchemaError(ValueError):
    """An input table is missing a column that has no default."""


class DataCheckError(RuntimeError):
    """Rows were lost or duplicated, or a key or required column failed validation."""


class ConcurrentWriteError(RuntimeError):
    """Another job published to the same directory while this one was running."""


class CheckpointError(RuntimeError):
    """A streaming checkpoint does not match the output it is stored with."""

"""Exceptions raised for missing, invalid or modified job inputs."""


class MissingTableError(LookupError):
    """The requested table, snapshot or published version does not exist."""


class SchemaError(ValueError):
    """A declared column is missing from a table or has the wrong type."""


class InputsChangedError(RuntimeError):
    """An input was replaced while a job was reading it, so the results could mix two versions."""

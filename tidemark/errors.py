"""Exceptions raised by tidemark."""


class TidemarkError(Exception):
    """Base class for all tidemark exceptions."""


class DefinitionError(TidemarkError, ValueError):
    """A job's options, schema or arguments are invalid."""


class DataLossError(TidemarkError):
    """The source is empty or behind the committed offset; resuming would duplicate or skip rows."""


class ForeignBatchError(TidemarkError):
    """The sink already committed this batch number for a different checkpoint or offset range."""


class BadPayloadError(TidemarkError):
    """A JSON payload does not match its record type during a strict load."""


class LoadError(TidemarkError):
    """A database table's row count does not match the number of rows loaded into it."""


class InjectedFailure(TidemarkError):
    """A sink failure injected to test recovery on restart."""

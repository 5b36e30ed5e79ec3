"""Exceptions for invalid job input or configuration."""


class ProcurelensError(Exception):
    """Base class for exceptions raised explicitly by this library."""


class MissingInputError(ProcurelensError):
    """A required table, document or model is missing or only partially written."""


class SchemaMismatchError(ProcurelensError):
    """An input does not match its declared schema, e.g. a column is missing or has the wrong type."""


class OutputConflictError(ProcurelensError):
    """A write would overwrite data that is not a previous version of the same output."""


class ConfigurationError(ProcurelensError):
    """The Spark session is missing a setting that the job requires."""

"""Exceptions that report actionable errors to the user running a job."""


class TillsightError(Exception):
    """Base class for all errors intentionally raised by this package."""


class SettingsError(TillsightError):
    """A setting is unknown, missing or out of range."""


class MissingInputError(TillsightError):
    """A required source file or stored table does not exist."""


class SchemaError(TillsightError):
    """A file's header does not match the column mapping."""


class InsufficientHistoryError(TillsightError):
    """The sales history is too short for the requested operation."""


class OutputConflictError(TillsightError):
    """Writing an output would overwrite files that must be preserved."""

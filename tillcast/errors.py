"""Errors that stop a job with a message that its operator can act on."""


class TillcastError(Exception):
    """Base class of every error that the library raises on purpose."""


class SettingsError(TillcastError, ValueError):
    """A parameter or a session setting can't be used."""


class SchemaError(TillcastError):
    """A table or file doesn't have the columns that a job needs."""


class MissingInputError(TillcastError):
    """A table, report or model that a job reads doesn't exist."""


class DataQualityError(TillcastError):
    """The data failed a check that the job was asked to enforce."""


class UnmanagedOutputError(TillcastError):
    """An output location holds something that no job of this library wrote."""


class ConcurrentWriteError(TillcastError):
    """Another run published to the same location first."""

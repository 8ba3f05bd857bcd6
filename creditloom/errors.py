"""Exceptions that tell an operator why a job failed."""


class MissingInputError(LookupError):
    """A table, required column or saved model is missing."""


class DamagedInputError(ValueError):
    """An input file is corrupt and cannot be read without dropping or misparsing rows."""


class ModelTooLargeError(ValueError):
    """A saved model exceeds the size limit for distribution to the executors."""


class StorageError(RuntimeError):
    """A job has no safe output location."""

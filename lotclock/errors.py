"""Exceptions raised by the library."""


class LotclockError(Exception):
    """Base class for all lotclock errors."""


class InputError(LotclockError):
    """An input or setting is missing, empty or malformed."""


class ModelError(LotclockError):
    """A model is incomplete, or requires a field that is missing from the listings."""


class ExportError(LotclockError):
    """An output can't be written safely, or fails validation."""


class SizeLimitError(LotclockError):
    """Data that must fit in a single process exceeds its size limit."""

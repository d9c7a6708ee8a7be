"""Exceptions that callers and schedulers are expected to handle."""


class FootfallError(Exception):
    """Base class for all footfall errors."""


class BadRequestError(FootfallError, ValueError):
    """Raised when a report name, grain, target or setting is invalid."""


class NoInputError(FootfallError):
    """Raised when the requested period has no input data."""

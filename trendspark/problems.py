"""Data quality reporting: log a warning by default, or raise an error in strict mode."""

import logging

logger = logging.getLogger("trendspark")


class DataValidationError(ValueError):
    """Raised when input data violates a constraint that a job depends on."""


def report(message: str, strict: bool = False) -> str:
    """Raise in strict mode; otherwise log a warning and return the message for the job result."""
    if strict:
        raise DataValidationError(message)
    logger.warning(message)
    return message

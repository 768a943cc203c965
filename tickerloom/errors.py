"""Exception types that callers may want to handle separately."""

from collections.abc import Iterable


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, context: str, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(f"{context}: missing required columns {self.missing}")


class NoPriceSourceError(RuntimeError):
    """Raised when none of the configured price sources can be read."""


class ShortHistoryError(ValueError):
    """Raised when there are too few dates to train on."""


class InvalidKeyError(ValueError):
    """Raised when a key that must uniquely identify rows is null or duplicated."""

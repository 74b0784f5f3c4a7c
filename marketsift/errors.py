"""Custom exceptions raised by marketsift jobs."""


class MarketSiftError(Exception):
    """Base exception for invalid input and job failures."""


class NoDataError(MarketSiftError):
    """A job found no input data and aborted before overwriting existing data."""


class InvalidDateError(MarketSiftError, ValueError):
    """A date argument or setting is not a valid date."""


class InvalidSettingsError(MarketSiftError, ValueError):
    """The settings cannot be read, or contain an unknown key or invalid value."""


class StepError(MarketSiftError):
    """A step in a multi-step job failed. Completed steps are not rolled back."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step '{step}' failed: {cause}")
        self.step = step

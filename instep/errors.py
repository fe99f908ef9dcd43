"""Errors raised by the library."""


class ConfigurationError(ValueError):
    """Raised when a job's configuration is invalid."""


class NotAFeed(ValueError):
    """Raised when an input is missing the required change feed metadata columns."""


class MissingTable(LookupError):
    """Raised when a table does not exist and there is no definition to create it from."""

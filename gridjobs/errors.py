"""Errors the jobs raise when they must refuse to work."""


class ConfigurationError(ValueError):
    """The configuration tables break a rule the impact model relies on."""


class RejectedRunsError(ValueError):
    """A batch holds runs that must be refused."""


class AlreadyPublishedError(RuntimeError):
    """Some requested runs already have a published result; ``runs`` holds them all."""

    def __init__(self, message: str, runs=None):
        super().__init__(message)
        self.runs = runs

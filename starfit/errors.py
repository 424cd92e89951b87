"""Exceptions that jobs raise instead of returning an incorrect or partial result."""


class MissingInputError(FileNotFoundError):
    """A required file, table or model does not exist."""


class IncompleteOutputError(RuntimeError):
    """A stored table or model was only partially written, or some of its files are missing."""


class ConfigurationError(RuntimeError):
    """The Spark session is missing a required setting."""


class ConvergenceError(RuntimeError):
    """An iterative fit did not converge to the requested tolerance."""


class ConvergenceWarning(RuntimeWarning):
    """An iterative fit reached its iteration limit while still improving. The result is usable."""

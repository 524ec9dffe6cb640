"""Custom exceptions raised by the jobs."""


class SchemaError(ValueError):
    """A declared column is missing from a source or has an incompatible type."""


class DataCheckError(ValueError):
    """The data violates a constraint that a job relies on, such as key uniqueness."""


class ConvergenceError(RuntimeError):
    """An iterative fit did not converge to the requested tolerance."""

"""The exception raised when an iterative fit fails to converge."""


class ConvergenceError(RuntimeError):
    """A fit reached its iteration limit before converging, so no model is returned."""

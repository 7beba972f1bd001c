"""Corporate-action mastering and term-sheet validation on Apache Spark."""

__version__ = "0.1.0"

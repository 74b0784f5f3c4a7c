"""Find unusual price, volume and news behaviour in large panels of securities with Spark."""

__version__ = "0.1.0"

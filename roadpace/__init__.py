"""Average speeds, incremental loads and traffic analytics for speed-radar data, on Spark."""

__version__ = "0.1.0"

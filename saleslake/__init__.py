"""Sales analytics on Spark: JSON messages to Bronze, Bronze to Silver, Silver to reports."""

__version__ = "0.1.0"

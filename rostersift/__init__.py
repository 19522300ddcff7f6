"""Clean, audit and load employee records with Spark."""

__version__ = "0.1.0"

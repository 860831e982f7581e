"""Clean, deduplicate, validate and load legal entity records with Apache Spark."""

__version__ = "0.1.0"

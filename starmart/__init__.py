"""Build, validate and report on a dimensional sales warehouse with Apache Spark."""

__version__ = "0.1.0"

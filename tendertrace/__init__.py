"""Audit public procurement networks with Spark."""

__version__ = "0.1.0"

"""Bookkeeping reports and analyses for many small shops at once, on PySpark."""

__version__ = "0.1.0"

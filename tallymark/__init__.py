"""Spark jobs that count, rank and match check-ins, headlines, token sets and grades."""

__version__ = "0.1.0"

"""Supporter, fundraising and e-mail analytics for campaigning organisations, on Spark."""

__version__ = "0.1.0"

"""Sewer billing on Spark: link sewer accounts to the water accounts that feed them."""

__version__ = "0.1.0"

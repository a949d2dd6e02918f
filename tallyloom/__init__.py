"""Spark jobs for manufacturing and retail data: prices, baskets, production reversals, store reports and web pages."""

__version__ = "0.1.0"

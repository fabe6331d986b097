"""Conformed, historised and query-ready grid data from the monthly CSV exports of electric utilities."""

__version__ = "0.1.0"

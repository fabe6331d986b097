"""Definitions and readers for the utilities' source feeds."""

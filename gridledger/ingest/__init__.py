"""Ingest CSV files from landing directories into string-typed raw tables."""

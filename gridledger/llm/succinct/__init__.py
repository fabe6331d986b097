"""Succinct data structures that each task builds for its partition and queries in batches."""

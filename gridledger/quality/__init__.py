"""Data quality monitoring: completeness, consistency and plausibility of the source data."""

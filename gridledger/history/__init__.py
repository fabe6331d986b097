"""Load and query the SCD Type 2 history of circuits and DER."""

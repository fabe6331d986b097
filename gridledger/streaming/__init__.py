"""Incrementally maintained streaming tables that tolerate out-of-order and duplicate raw rows."""

"""Conform both utilities' raw string data to a common typed model of circuits, installed DER and planned DER."""

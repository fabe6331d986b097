"""Grid planning analytics: capacity, interconnection queues and their trends over time."""

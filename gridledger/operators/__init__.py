"""Domain-independent DataFrame operators. All are skew-safe: none collects a hot key in a single task."""

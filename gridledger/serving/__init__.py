"""Current-state tables, the two serving tables built from them, and the lookup queries they support."""

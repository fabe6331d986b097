"""Column expressions composed from Spark's built-in functions so that they run inside the JVM."""

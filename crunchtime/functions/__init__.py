"""Column builders: every rule of the scoring method as a Spark expression."""

"""End-to-end jobs: they read the input tables, run the operators and write
their results with Spark's committed writers."""

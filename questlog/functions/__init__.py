"""Column expressions used across the jobs: payload parsing, HTTP request parsing and clock arithmetic.

All are built from Spark's own SQL functions, so they run inside whole-stage
code generation and never leave the JVM.
"""

"""Column expressions: coordinate parsing, distances, text and date cleaning.

All of them are built from Spark SQL functions, so they run inside the JVM
with whole-stage code generation and need no Python worker.
"""

"""Builders for scalar and aggregate SQL expressions.

Each takes and returns Spark SQL strings, so expressions compose freely and are evaluated in the JVM,
and a 40-column projection takes 40 Py4J calls instead of a thousand.
"""

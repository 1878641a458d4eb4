"""Builders for scalar Spark SQL expressions.

Each function takes and returns SQL strings, so the same definition works in `selectExpr`, `where`
and the warehouse's catalog view, and runs entirely as generated JVM code.
"""

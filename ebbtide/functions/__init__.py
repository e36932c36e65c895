"""Spark SQL expression builders.

The builders take and return SQL strings. Feature tables have about 75 columns, and a SQL string needs one
JVM round trip per column, whereas the ``Column`` API needs one per operator.
"""

"""Column expressions that use only Spark's built-in functions.

The per-field parsers used during loading take a column name and are written as SQL expressions.
Every `Column` operation is a call into the JVM, and hundreds of them would slow job startup.
"""

"""Column expressions shared by the jobs, using only Spark built-in functions.

Parameters of type ``str`` accept a column name or any SQL expression.
"""

"""Spark SQL expression builders.

These functions take and return SQL strings for use with ``selectExpr``, ``where`` and ``F.expr``. They use only
built-in Spark functions, so the expressions are compiled into the enclosing stage.
"""

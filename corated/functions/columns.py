"""Helpers for using SQL expression strings with the DataFrame API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts strings such as 4f, 0x1p2 and inf.
DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def to_aliased_columns(**expressions: str) -> list[Column]:
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def aggregate(
    rows: DataFrame, by: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Apply ``groupBy(by).agg(...)`` with the aggregates given as ``name="sql"``."""
    return rows.groupBy(*by).agg(*to_aliased_columns(**aggregates))


def with_sql_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns given as ``name="sql"``, like ``withColumns``."""
    aliased_exprs = {name: f"{sql} AS `{name}`" for name, sql in expressions.items()}
    if aliased_exprs.keys().isdisjoint(rows.columns):
        return rows.selectExpr("*", *aliased_exprs.values())
    return rows.selectExpr(
        *({name: f"`{name}`" for name in rows.columns} | aliased_exprs).values()
    )


def cast_columns_strict(rows: DataFrame, /, **columns: tuple[str, str]) -> DataFrame:
    """Select and cast numeric columns given as ``name=(source, type)``.

    A value that is missing or not a finite decimal fails the query with an error listing the row's source values.
    """
    casts = {
        name: f"try_cast(`{source}` AS {data_type})"
        for name, (source, data_type) in columns.items()
    }
    numeric_checks = (
        f"string(`{source}`) RLIKE r'{DECIMAL_PATTERN}' AND abs(double({casts[name]})) < double('inf')"
        for name, (source, _) in columns.items()
    )
    is_invalid = f"({' AND '.join(numeric_checks)}) IS NOT TRUE"
    fields = ", ".join(
        f"coalesce(string(`{source}`), '')" for source, _ in columns.values()
    )
    error_expr = (
        f"raise_error('Missing or non-numeric field in: ' || concat_ws(',', {fields}))"
    )
    return rows.selectExpr(
        *(
            f"if({is_invalid}, {error_expr}, {value}) AS {name}"
            for name, value in casts.items()
        )
    )

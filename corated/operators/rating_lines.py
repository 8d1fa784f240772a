"""Parse the lines of exported rating files: rows of ``file_name``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.plans.skew import lookup_join
from corated.plans.storage import materialize

LINE_KEY_COLUMNS = ("file_name", "line_no")

# Expected format of the first three comma-separated fields: two ids that fit in 64 bits and a rating from 0 to 5.
ID_PATTERN = r"\A[0-9]{1,18}\z"
RATING_PATTERN = r"\A0*([0-4](\.[0-9]+)?|5(\.0+)?)\z"
FIELD_SPECS = (
    ("user_id", "long", ID_PATTERN, "bad_user"),
    ("item_id", "long", ID_PATTERN, "bad_item"),
    ("rating", "double", RATING_PATTERN, "bad_rating"),
)


def classify_lines(lines: DataFrame, with_rating: bool = True) -> DataFrame:
    """Add ``is_header``, the typed fields, and ``reason``: the line's first validation error, or null if valid.

    Any line identical to the first line of its file is a header, even if it looks like data. Fields are not
    trimmed or unquoted, and extra fields are ignored.
    """
    fields = list(enumerate(FIELD_SPECS if with_rating else FIELD_SPECS[:2]))
    headers = materialize(
        aggregate(lines, ["file_name"], header="min_by(line_text, line_no)"), "headers"
    )
    split_lines = with_sql_columns(
        lookup_join(lines, headers, "file_name"),
        field=f"split(line_text, ',', {len(fields) + 1})",
    )
    error_cases = (
        f"WHEN get(field, {i}) NOT RLIKE r'{pattern}' THEN '{reason}'"
        for i, (_, _, pattern, reason) in fields
    )
    return split_lines.selectExpr(
        *LINE_KEY_COLUMNS,
        "line_text",
        "line_text = header AS is_header",
        f"CASE WHEN size(field) < {len(fields)} THEN 'short' {' '.join(error_cases)} END AS reason",
        *(
            f"try_cast(get(field, {i}) AS {data_type}) AS {name}"
            for i, (name, data_type, _, _) in fields
        ),
    )


def get_valid_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the typed fields of valid lines, excluding headers."""
    return classified_lines.filter("NOT is_header AND reason IS NULL").drop(
        "line_text", "is_header", "reason"
    )


def get_invalid_lines(classified_lines: DataFrame) -> DataFrame:
    """Return invalid lines with their original text and rejection reason."""
    return classified_lines.filter("NOT is_header AND reason IS NOT NULL").selectExpr(
        *LINE_KEY_COLUMNS, "line_text", "reason"
    )


def validate_files(classified_lines: DataFrame) -> DataFrame:
    """Count each file's lines and mark it as accepted only if it has a header and no invalid lines."""
    is_invalid = "NOT is_header AND reason IS NOT NULL"
    file_stats = aggregate(
        classified_lines,
        ["file_name"],
        n_header="count_if(is_header)",
        n_good="count_if(NOT is_header AND reason IS NULL)",
        n_bad=f"count_if({is_invalid})",
        first_bad_line=f"min(if({is_invalid}, line_no, null))",
        header_missing="any(is_header AND reason IS NULL)",
    )
    return with_sql_columns(file_stats, accepted="n_bad = 0 AND NOT header_missing")

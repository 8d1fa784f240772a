"""Encode sparse 64-bit ids as contiguous matrix indices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corated.operators.pairs import PAIR_COLUMNS
from corated.operators.ratings import HAS_IDS, SIDES, explode_by_side, get_distinct_keys
from corated.plans.ranking import add_row_numbers
from corated.plans.skew import lookup_join


def index_ids(df: DataFrame, column: str) -> DataFrame:
    """Assign zero-based indices to a column's distinct non-null values in ascending order, as (``idx``, ``id``)."""
    return _assign_indices(
        df.selectExpr("0 AS side", f"{column} AS id").dropna()
    ).select("idx", "id")


def build_id_dictionary(interactions: DataFrame) -> DataFrame:
    """Index users and items separately, as in ``index_ids``, into one (``side``, ``id``, ``idx``) lookup table."""
    return _assign_indices(explode_by_side(interactions.filter(HAS_IDS))).select(
        "side", "id", "idx"
    )


def encode_cells(interactions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build the binary item-by-user matrix as (``item_idx``, ``user_idx``, ``entry``), omitting zero entries."""
    cells = get_distinct_keys(interactions)
    for side in SIDES:
        cells = lookup_join(
            cells, _select_dictionary_side(dictionary, side), f"{side}_id"
        )
    return cells.selectExpr("item_idx", "user_idx", "1d AS entry")


def decode_cells(matrix: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the original ``item_id`` and ``user_id`` to each cell of an encoded matrix."""
    for side in SIDES:
        matrix = lookup_join(
            matrix, _select_dictionary_side(dictionary, side), f"{side}_idx"
        )
    return matrix.select("item_idx", "user_idx", "item_id", "user_id", "entry")


def decode_pair_ids(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """Replace the indices in ``item_a`` and ``item_b`` with their original ids, using the output of ``index_ids``."""
    decoded = pairs
    for column in PAIR_COLUMNS:
        id_lookup = index.selectExpr(f"idx AS {column}", "id AS decoded_id")
        decoded = (
            lookup_join(decoded, id_lookup, column)
            .drop(column)
            .withColumnRenamed("decoded_id", column)
        )
    return decoded.select(*pairs.columns)


def _assign_indices(ids: DataFrame) -> DataFrame:
    return add_row_numbers(ids.distinct(), ["side"], ["id"], "idx")


def _select_dictionary_side(dictionary: DataFrame, side: str) -> DataFrame:
    return dictionary.filter(f"side = '{side}'").selectExpr(
        f"id AS {side}_id", f"idx AS {side}_idx"
    )

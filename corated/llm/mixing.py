"""Mix sources to target weights using a low-discrepancy schedule.

Each source is treated as a stream of words, with its documents reshuffled for every epoch. The stream is truncated
at the source's target and split into fixed-size blocks. The van der Corput sequence, mapped through the sources'
cumulative weights, then assigns the slots of the training run to sources, and a source's n-th slot gets its n-th
block. Any contiguous range of slots therefore contains the sources in approximately their target proportions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from corated.functions.columns import aggregate, with_sql_columns
from corated.llm.corpus import (
    DOC_KEY,
    deduplicate_by_key,
    select_with_doc_key,
    workspace,
)
from corated.plans.skew import lookup_join, repartition_for_parallelism
from corated.plans.storage import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\\x20\\x09-\\x0D]+"

# Null-safe join and sort key for sources. A null source maps to a regular value that sorts last.
_SOURCE_KEY_EXPR = "coalesce('0' || source, '1') AS source_key"

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class Mixture:
    """A source mixing plan.

    ``documents`` has one row per input row: ``doc_id``, ``source``, its ``size`` in words, its source's
    ``source_size`` and ``target``, and the number of words ``taken`` from it across all epochs. ``pieces`` maps
    document spans to each ``slot``: ``n_words`` words starting at ``first_word``, placed at ``slot_offset``.
    """

    documents: DataFrame
    pieces: DataFrame

    def texts(self, documents: DataFrame) -> DataFrame:
        """Return ``pieces`` with their ``text`` sliced from the original ``documents``, preserving whitespace."""
        fields = "slot, slot_offset, doc_id, source, epoch, first_word, n_words"
        pieces_by_doc = aggregate(
            self.pieces, [*DOC_KEY, "row_id"], pieces=f"collect_list(struct({fields}))"
        )
        texts = deduplicate_by_key(select_with_doc_key(documents, "text")).join(
            pieces_by_doc.hint("merge"), DOC_KEY
        )
        slices = F.arrow_udf(_slice_texts_by_words, "array<string>")(
            "text", "pieces.first_word", "pieces.n_words"
        )
        pairs = texts.select(F.inline(F.arrays_zip("pieces", slices.alias("text"))))
        return pairs.select("pieces.*", "text")


def assign_round_robin_weights(
    documents: DataFrame, cycle: Sequence[float]
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(
        documents.selectExpr("source", _SOURCE_KEY_EXPR, "1L AS one").distinct(),
        "sources",
    )
    numbered = _with_running_total(sources, ["source_key"], "one", "number")
    weights = ", ".join(f"{float(weight)!r}D" for weight in cycle)
    return numbered.selectExpr(
        "source", f"array({weights})[int(number % {len(cycle)})] AS weight"
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``volume`` times the corpus word count, allocated to sources by ``weights`` (source, weight).

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the others by weight.
    A source contributes its target rounded down to a whole word, and only its last block may be partial. The plan
    depends only on the rows and ``seed``, not on row order or partitioning.

    Words are split on ASCII whitespace. Null or empty texts contribute no words. A null source is treated as a regular
    source. Sources without a positive weight contribute nothing, and if a source has several weights the largest is
    used. Duplicate rows count as separate documents, long documents span blocks, and empty input gives an empty plan.
    """
    sizes = select_with_doc_key(
        documents,
        "doc_id",
        "source",
        _SOURCE_KEY_EXPR,
        f"bigint(coalesce(regexp_count(text, '{WORD_PATTERN}'), 0)) size",
    )
    with workspace(documents.sparkSession) as in_outer_scope:
        sizes = materialize(
            with_sql_columns(sizes, row_id="monotonically_increasing_id()"), "sizes"
        )
        targets = _compute_source_targets(sizes, weights, volume, max_epochs)
        quotas = with_sql_columns(
            targets,
            quota="floor(target + 1e-6)",
            epochs="coalesce(ceil(try_divide(quota, source_size)), 0)",
            stream_words="epochs * source_size",
            n_blocks=f"(quota + {block_words - 1}) div {block_words}",
        )
        streams = materialize(
            _with_running_total(quotas, ["source_key"], "stream_words", "stream_start"),
            "streams",
        )
        sources, metrics = materialize_with_metrics(
            _with_running_total(streams, ["source_key"], "n_blocks", "first_block"),
            "sources",
            n="count(*)",
            blocks="sum(n_blocks)",
        )
        source_docs = lookup_join(sizes, sources, "source_key", at_most=metrics["n"])
        # Force a sort-merge join: both sides are exploded from smaller tables, so Spark could wrongly broadcast one.
        schedule = build_source_schedule(sources, metrics["blocks"]).hint("merge")
        pieces = _blocks(source_docs, block_words, seed).join(
            schedule, ["source_key", "block"]
        )
        pieces = in_outer_scope(
            materialize, pieces.drop("source_key", "block"), "pieces"
        )
        doc_usage = lookup_join(
            source_docs,
            aggregate(pieces, ["row_id"], taken="sum(n_words)"),
            "row_id",
            "left",
        )
        summary = doc_usage.selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        )
        return Mixture(in_outer_scope(materialize, summary, "mixed"), pieces)


def build_source_schedule(sources: DataFrame, n_slots: int) -> DataFrame:
    """Assign each ``slot`` below ``n_slots`` a ``source_key``, with its rank within that source as ``block``.

    The first 2^m van der Corput points are the multiples of 2^-m, where point i is the bit reversal of i. A source
    is assigned ``n_blocks`` points starting at ``first_block``, so it gets exactly that many slots; unassigned points
    are skipped. Ranks are computed in closed form, which avoids sorting a source's slots in a single partition.
    """
    bits = max(n_slots - 1, 1).bit_length()
    stride = math.isqrt(n_slots) + 1

    def count_preceding_points_below(bound: str) -> str:
        # For each set bit b of a point, it is preceded by the points that share its bits below b and have b unset.
        count_per_bit = f"shiftright({bound} - point % shiftleft(1L, b) + shiftleft(2L, b) - 1, b + 1)"
        return f"aggregate(sequence(0, {bits - 1}), 0L, (n, b) -> n + getbit(point, b) * {count_per_bit})"

    source_ranges = sources.filter("n_blocks > 0").selectExpr(
        "source_key", "first_block", "first_block + n_blocks AS beyond"
    )
    chunks = with_sql_columns(
        source_ranges, start=f"explode(sequence(first_block, beyond - 1, {stride}))"
    )
    points = with_sql_columns(
        repartition_for_parallelism(chunks, "start"),
        point=f"explode(sequence(start, least(start + {stride}, beyond) - 1))",
    )
    return points.selectExpr(
        "source_key",
        f"{count_preceding_points_below('beyond')} - {count_preceding_points_below('first_block')} AS block",
        f"{count_preceding_points_below(f'{n_slots}L')} AS slot",
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until the capped sources reach the volume."""
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')").selectExpr(
        _SOURCE_KEY_EXPR, "double(weight) weight"
    )
    weighted_sources = lookup_join(
        aggregate(sizes, ["source_key"], source_size="sum(size)"),
        aggregate(valid_weights, ["source_key"], weight="max(weight)"),
        "source_key",
        "left",
    )
    sources, metrics = materialize_with_metrics(
        with_sql_columns(
            weighted_sources,
            weight="coalesce(weight, 0)",
            cap=f"source_size * {float(max_epochs)!r}D",
        ),
        "weights",
        words="sum(source_size)",
        weight="sum(weight)",
    )
    words_per_weight = 0.0
    capped_words = 0.0
    uncapped_weight = metrics["weight"]
    while (
        uncapped_weight
        and (candidate := (volume * metrics["words"] - capped_words) / uncapped_weight)
        > words_per_weight
    ):
        words_per_weight = candidate
        is_capped = f"weight * {words_per_weight!r}D > cap"
        totals = aggregate(
            sources,
            given=f"sum(if({is_capped}, cap, 0))",
            weight=f"sum(if({is_capped}, 0, weight))",
        )
        capped_words, uncapped_weight = totals.first()
    return sources.selectExpr(
        "source_key",
        "source_size",
        f"least(cap, weight * {words_per_weight!r}D) AS target",
    )


def _blocks(source_docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source's documents once per epoch and split them into pieces at numbered block boundaries."""
    id_columns = [*DOC_KEY, "row_id", "doc_id", "source", "source_key"]
    doc_epochs = source_docs.filter("size > 0 AND epochs > 0").selectExpr(
        *id_columns,
        "size",
        "quota",
        "stream_start",
        "explode(sequence(0L, epochs - 1)) AS epoch",
    )
    shuffled = materialize(
        with_sql_columns(
            doc_epochs, luck=f"xxhash64({seed}, epoch, doc_no, text_hash)"
        ),
        "passes",
    )
    positioned = _with_running_total(
        shuffled,
        ["source_key", "epoch", "luck", *DOC_KEY, "row_id"],
        "size",
        "position",
    )
    within_quota = with_sql_columns(
        positioned, start="position - stream_start", stop="least(start + size, quota)"
    ).filter("start < stop")
    pieces = with_sql_columns(
        within_quota,
        block=f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))",
    )
    piece_start = f"greatest(start, block * {block_words})"
    return pieces.selectExpr(
        *id_columns,
        "block",
        "epoch",
        f"{piece_start} % {block_words} AS slot_offset",
        f"{piece_start} - start AS first_word",
        f"least(stop, (block + 1) * {block_words}) - {piece_start} AS n_words",
    )


def _with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col``, computed per range partition and offset by earlier partitions."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            values = batch[value_col].to_numpy()
            yield batch.append_column(
                output_col, pa.array(running_total + np.cumsum(values) - values)
            )
            running_total += values.sum()

    partitioned = with_sql_columns(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by),
        run="spark_partition_id()",
    )
    schema = StructType([*partitioned.schema, StructField(output_col, LongType())])
    local_sums = materialize(partitioned.mapInArrow(accumulate, schema), "ranges")
    totals = dict(aggregate(local_sums, ["run"], total=f"sum({value_col})").collect())
    offsets = np.cumsum(
        [
            0,
            *(
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
        ]
    )
    return with_sql_columns(
        local_sums,
        **{
            output_col: f"{output_col} + array({', '.join(f'{offset}L' for offset in offsets)})[run]"
        },
    ).drop("run")


def _slice_texts_by_words(
    texts: pa.Array, first_words: pa.Array, n_words: pa.Array
) -> pa.Array:
    def slice_text(
        text: bytes, word_offsets: list[int], word_counts: list[int]
    ) -> list[bytes]:
        is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
        starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
        starts[0] = 0
        return [
            text[starts[offset] : starts[offset + count]]
            for offset, count in zip(word_offsets, word_counts, strict=True)
        ]

    texts = (text.as_py() for text in texts.cast(pa.large_binary()))
    return pa.array(
        map(slice_text, texts, first_words.to_pylist(), n_words.to_pylist()),
        pa.list_(pa.string()),
    )

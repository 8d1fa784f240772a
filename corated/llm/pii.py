"""Replace PII with synthetic values of the same type, consistently across the corpus.

Unlike masking, surrogates keep the text natural for training and make any PII the detectors missed hard to
distinguish from the synthetic values.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from corated.functions.columns import aggregate, with_sql_columns
from corated.llm.corpus import (
    DOC_KEY,
    DocumentResults,
    select_with_doc_key,
    map_texts,
    pack_rows,
    unpack_rows,
    workspace,
)
from corated.llm.entities import find_mentions
from corated.llm.surrogates import match_original_format, surrogate
from corated.plans.ranking import build_window_clause
from corated.plans.skew import lookup_join
from corated.plans.storage import materialize, materialize_with_metrics

_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}
_MENTIONS_SCHEMA = pa.schema(
    {"mentions": pa.list_(pa.struct(_SPAN_FIELDS | {"value": pa.string()}))}
)
_REWRITE_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "entities": pa.list_(pa.struct(_SPAN_FIELDS))}
)


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize ``text`` and add ``entities``: each surrogate's ``start``, ``end`` and ``kind`` in the new text.

    Replaces names, email and IP addresses, phone, card, account and social security numbers, and credentials.
    Surrogates preserve the original's format, script and (for names) gender, and have valid check digits. An entity
    gets the same surrogate across all documents and spellings. Surrogates are unique per entity and never match a
    value detected in the corpus. They depend on ``key``, which must be kept secret, and not on row order.

    Null texts, empty texts and texts without PII are returned unchanged. IDs may be null, duplicate rows get the same
    result, and empty input returns no rows. Intermediate tables containing real values are deleted before returning.
    """
    if not key:
        raise ValueError("key must not be empty")

    def detect_mentions(texts: pa.Array) -> list:
        return [list(map(find_mentions, texts.to_pylist()))]

    with workspace(documents.sparkSession) as in_outer_scope:
        mentions = map_texts(
            select_with_doc_key(documents, "text"), detect_mentions, _MENTIONS_SCHEMA
        ).selectExpr(*DOC_KEY, "inline(mentions)")
        mentions = materialize(mentions, "mentions")
        surrogates = assign_surrogates(
            materialize(mentions.select("kind", "value").distinct(), "entities"), key
        )
        edits = aggregate(
            lookup_join(mentions, surrogates, ["kind", "value"]),
            DOC_KEY,
            edits="collect_set(struct(start, end, kind, surrogate))",
        )
        edits = in_outer_scope(
            DocumentResults.store, edits, "1 + length(string(edits)) div 16"
        )
    rewritten = F.arrow_udf(_rewrite_texts, from_arrow_type(_REWRITE_RESULT_TYPE))(
        F.expr("if(edits IS NULL, null, row.text)"), "edits"
    )
    rows = edits.onto(pack_rows(documents)).withColumn("new", rewritten)
    return unpack_rows(
        rows,
        text="coalesce(new.text, row.text)",
        entities="coalesce(new.entities, array())",
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each (``kind``, ``value``) a unique ``surrogate`` that does not match any real value.

    ``entities`` must be materialized and distinct. Each attempt generates one candidate per pending entity. On a
    collision, the first entity in sort order keeps the candidate and the others retry. An entity also retries if its
    candidate is a real value or is already assigned.
    """
    pending, assignments = entities, []
    for attempt in count():
        candidates = pending.withColumn(
            "surrogate", _make_surrogate_udf(key, attempt)("kind", "value")
        )
        reserved = [
            entities.selectExpr("value AS surrogate"),
            *(assigned.select("surrogate") for assigned in assignments),
        ]
        combined = candidates.unionByName(
            reduce(DataFrame.union, reserved), allowMissingColumns=True
        )
        ranked = with_sql_columns(
            combined,
            wins=f"row_number() {build_window_clause(['surrogate'], ['kind NULLS FIRST', 'value'])} = 1",
        )
        results, metrics = materialize_with_metrics(
            ranked.where("kind IS NOT NULL"), "draws", lost="count_if(NOT wins)"
        )
        assignments.append(results.where("wins").drop("wins"))
        if not metrics["lost"]:
            return reduce(DataFrame.union, assignments)
        pending = results.where("NOT wins").select("kind", "value")


def _make_surrogate_udf(key: bytes, attempt: int):
    def generate_surrogates(kinds: pa.Array, values: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist(), strict=True)
        return pa.array(
            [surrogate(key, kind, value, attempt) for kind, value in entities],
            pa.string(),
        )

    return F.arrow_udf(generate_surrogates, "string")


def _rewrite_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def apply_edits(text: str, doc_edits: list[dict]) -> dict:
        parts, entities, cursor, offset = [], [], 0, 0
        for start, end, kind, replacement in sorted(
            tuple(edit.values()) for edit in doc_edits
        ):
            formatted = match_original_format(text[start:end], kind, replacement)
            parts += [text[cursor:start], formatted]
            entities.append((start + offset, start + offset + len(formatted), kind))
            cursor = end
            offset = offset + len(formatted) - (end - start)
        return {"text": "".join([*parts, text[cursor:]]), "entities": entities}

    pairs = zip(texts.to_pylist(), edits.to_pylist(), strict=True)
    return pa.array(
        [
            apply_edits(text, doc_edits) if doc_edits else None
            for text, doc_edits in pairs
        ],
        _REWRITE_RESULT_TYPE,
    )

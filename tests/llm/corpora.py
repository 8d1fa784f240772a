"""Small synthetic corpora for the tests."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from corated.llm.tables import TABLE_COLUMNS
from corated.sources.tables import table_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "given",
    "doc_no",
    "TEXT_HASH",
    "size",
    "place",
    "Score",
    "kept",
    "n_words",
    "key",
    "label",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\n",
    "one",
    "One TWO",
    "12 34 !!",
    "nul\x00byte \u00a0 Ünï 漢字 😀 x\r\ny",
]


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi nu pe ra si to"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_document_table(rows) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text) tuples, optionally followed by lang and source."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def documents(spark, rows):
    return spark.createDataFrame(make_document_table(rows)).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"map('own', '{name}') AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_passes_columns_through(result, *replaced_columns):
    """Assert that column names are unique and pass-through columns are unchanged, except ``replaced_columns``."""
    column_names = [name.lower() for name in result.column_names]
    assert len(column_names) == len(set(column_names))
    for name in CONFLICTING_COLUMNS:
        if name.lower() not in replaced_columns:
            assert result[name].to_pylist() == [[("own", name)]] * len(result)


def table(spark, rows, **column_types):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
    )


def read(data_dir, name) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir, sql) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_COLUMNS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()

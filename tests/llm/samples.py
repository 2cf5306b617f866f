"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa

from footfall.llm.tables import SCHEMAS
from tests.compare import assert_rows_equal, to_sorted_rows

# Output and intermediate column names that could collide with a caller's input columns.
CONFLICTING_COLUMNS = (
    "score kept keep_id range content count src dst leaks token_ids secrets component draw "
    "_salt _fields _key _cuts _pieces _toxicity _leaks _unwanted column_0 with.dot"
).split()


def generate_text(seed, num_words=80):
    """Generate sentences of random words. Texts with different seeds share almost no words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 8)))
        + ("." if rng.random() < 0.1 else "")
        for _ in range(num_words)
    )


def make_documents(spark, texts):
    """Build a documents DataFrame from texts (assigned IDs 0, 1, ...) or ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def table(spark, rows, **column_types):
    rows = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(rows).coalesce(3)


def make_edge_case_documents(spark):
    """Build documents with nulls in every column, empty and very long texts, duplicates and conflicting extra columns."""
    long_text = f"{generate_text('long', 200_000)} {'z' * 30_000}"
    rows = [
        (0, None, None, None, None),
        (1, "", "en", "a", 0),
        (2, " \t\n", "en", None, 3),
        (3, long_text, "en", "a", len(long_text)),
        (4, generate_text(4), "fr", "b", 1),
        (4, generate_text(4), "fr", "b", 1),
        (None, generate_text(5), "fr", "b", None),
        (6, "\x00 İ 漢字 🙂 123", None, "c", 7),
    ]
    int_type, str_type = pa.int64(), pa.string()
    docs = table(
        spark,
        rows,
        doc_id=int_type,
        text=str_type,
        lang=str_type,
        source=str_type,
        n_chars=int_type,
    )
    return docs.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def collect_by_id(result, *columns):
    """Map each ``doc_id`` to a tuple of the given columns, or to the value itself for a single column."""
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in result.select("doc_id", *columns).collect()
    }


def assert_extra_columns_preserved(result, replaced=()):
    """Assert that the extra columns from ``make_edge_case_documents`` are unchanged and all column names are unique."""
    assert len(set(result.columns)) == len(result.columns)
    extras = result.select(
        *[f"`{name}`" for name in CONFLICTING_COLUMNS if name not in replaced]
    )
    assert {value for row in extras.collect() for value in row} == {"mine"}


def assert_matches_sql(result, query, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(query))
    assert result.columns == expected.column_names
    assert_rows_equal(result, to_sorted_rows(expected))

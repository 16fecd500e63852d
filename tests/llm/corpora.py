"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, create_df

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "aa": "ka ti mo ru sa ne hi yo".split(),
    "bb": "sch ung ver lich keit ü ein tz".split(),
    "cc": "ция про ост ни ва же ль сто".split(),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """row key range size shard slot block term position chunk digest fingerprint component_id label cell score
    rejected lot queue epoch weight n_uses count license coverage cues toxic n_words _salt _range a.b""".split()


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def generate_edge_case_texts(rng: random.Random) -> list[str | None]:
    """Return texts covering nulls, blanks, unusual whitespace, non-ASCII, repetition and a 40,000-word document."""
    special_chars_text = "a b\tc\x0bd\x0ce\r\nf g\x00h  Éé ß İ 😀"
    return [
        None,
        None,
        "",
        " \t\n",
        "12 !!",
        "one",
        "ONE",
        special_chars_text,
        "ha " * 300,
        generate_text(rng, 40_000),
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return with_conflicting_columns(create_df(spark, schema, rows).coalesce(2))


def deduplicate_by_id(rows: Iterable[tuple]) -> dict[int, str | None]:
    """Map each non-null ID to its lexicographically greatest text, as operators do when looking up documents by ID."""
    rows_with_id = [row[:2] for row in rows if row[0] is not None]
    return dict(
        sorted(rows_with_id, key=lambda row: (row[1] is not None, row[1] or ""))
    )


def write_tables(folder: Path, **tables: dict[str, list]) -> str:
    for name, columns in tables.items():
        column_types = {
            column: pa.int64() if column in ("doc_id", "item_id") else pa.string()
            for column in columns
        }
        pq.write_table(
            pa.table(columns, schema=pa.schema(column_types)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def assert_leading_columns_match_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the leading columns of ``df`` match the names and rows of a DuckDB query on the folder's tables."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    expected_columns = [
        name for name, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    assert df.columns[: len(expected_columns)] == expected_columns
    assert_rows_equal(df.select(*expected_columns), connection.sql(sql).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

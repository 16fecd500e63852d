"""Helpers for document DataFrames that preserve any extra columns, regardless of their names."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rideshed.execution import Checkpoint, checkpoint
from rideshed.operators.lookups import join_lookup

# Results use far more memory as Python objects than in Arrow, so limit how many are materialized at once.
ROWS_PER_SLICE = 128

TextProcessor = Callable[[Iterator[str]], Iterable[tuple]]


def iter_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Iterate over texts lazily to avoid copying the whole batch. Nulls become empty strings."""
    return (text.as_py() or "" for text in texts)


def extract_text_fields(
    text_col: str, schema: str, processor: TextProcessor
) -> dict[str, Column]:
    """Compute all columns in ``schema`` from ``text_col`` with a single Arrow UDF.

    ``processor`` receives a slice of the texts, with nulls as empty strings, and yields one tuple per text.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @F.arrow_udf(struct_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        slices = (
            texts[start : start + ROWS_PER_SLICE]
            for start in range(0, max(len(texts), 1), ROWS_PER_SLICE)
        )
        return pa.concat_arrays(
            [pa.array(list(processor(iter_texts(part))), arrow_type) for part in slices]
        )

    result = process_batch(F.col(text_col).cast("string"))
    return {name: result[name] for name in struct_type.names}


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and pack all columns into a ``row`` struct to avoid collisions with temporary columns."""
    return docs.select("doc_id", F.struct("*").alias("row"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a lookup key.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is kept.
    Only the ids and the rows with duplicate ids are shuffled.
    """
    valid_docs = docs.where("doc_id IS NOT NULL")
    duplicate_ids = checkpoint(
        valid_docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id")
    )
    if not duplicate_ids.rows:
        return valid_docs
    duplicates = join_lookup(
        pack_rows(valid_docs), duplicate_ids, ["doc_id"], "left_semi"
    )
    deduplicated = duplicates.groupBy("doc_id").agg(
        F.expr("max_by(row, struct(row.text, to_json(row))) AS row")
    )
    return without(valid_docs, duplicate_ids).union(deduplicated.select("row.*"))


def without(docs: DataFrame, ids: Checkpoint) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` on ``doc_id``. Texts are not shuffled if ``ids`` is small enough to broadcast."""
    return join_lookup(pack_rows(docs), ids, ["doc_id"], "left_anti").select("row.*")

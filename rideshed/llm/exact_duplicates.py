"""Exact duplicate detection using content-defined chunking.

Texts are split wherever a rolling hash falls below a threshold. The chunks are shuffled once to check for
digest collisions. Each document is then represented by its recipe, the ordered list of its chunk ids,
so results never depend on an unverified hash and long texts are never sorted or joined.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideshed.execution import checkpoint
from rideshed.llm.corpus import extract_text_fields
from rideshed.llm.hashing import GOLDEN_RATIO_MULTIPLIER
from rideshed.operators.lookups import join_lookup

ROLLING_WINDOW_BYTES = 8

Digest = Callable[[str], Column]


def split_into_chunks(data: bytes, chunk_bytes: int) -> list[bytes]:
    """Split into chunks of 0.25x to 8x ``chunk_bytes``. The last may be shorter; empty input gives one empty chunk."""
    min_size = max(chunk_bytes // 4, ROLLING_WINDOW_BYTES)
    max_size = 8 * chunk_bytes
    if len(data) <= min_size:
        return [data]
    windows = np.ndarray(len(data) - ROLLING_WINDOW_BYTES + 1, "<u8", data, strides=1)
    boundaries = (
        np.flatnonzero(windows * GOLDEN_RATIO_MULTIPLIER <= (2**64 - 1) // chunk_bytes)
        + ROLLING_WINDOW_BYTES
    )
    boundaries = [*boundaries.tolist(), len(data)]
    chunks, start = [], 0
    while start < len(data):
        end = min(
            boundaries[
                bisect_left(boundaries, start + min_size, hi=len(boundaries) - 1)
            ],
            start + max_size,
        )
        chunks.append(data[start:end])
        start = end
    return chunks


def build_chunk_recipes(
    docs: DataFrame, chunk_bytes: int = 1024, digest: Digest = F.xxhash64
) -> DataFrame:
    """Return the ``recipe`` and row count (``n_rows``) for each distinct ``doc_id`` and ``text_sha256``.

    A chunk's id is its ``digest``. If different chunks collide on a digest, their bytes are appended to
    the id, so recipes are equal if and only if the texts are.
    """

    def hash_and_chunk(texts: Iterator[str]) -> Iterator[tuple]:
        for text in texts:
            data = text.encode().lower()
            yield hashlib.sha256(data).hexdigest(), split_into_chunks(data, chunk_bytes)

    chunked = docs.select("doc_id", "text").withColumns(
        extract_text_fields(
            "text", "text_sha256 string, chunks array<binary>", hash_and_chunk
        )
    )
    chunks = chunked.select(
        "doc_id", "text_sha256", F.posexplode_outer("chunks").alias("place", "chunk")
    )
    chunks = chunks.withColumn("digest", digest("chunk"))

    collision_flags = chunks.groupBy("digest").agg(
        F.expr("min(chunk) != max(chunk) AS collides")
    )
    flagged = join_lookup(
        chunks, checkpoint(collision_flags.filter("collides")), ["digest"], "left"
    )
    chunks_with_ids = flagged.withColumn(
        "id", F.expr("concat_ws(':', hex(digest), if(collides, hex(chunk), NULL))")
    )
    return chunks_with_ids.groupBy("doc_id", "text_sha256").agg(
        F.expr(
            "array_join(sort_array(collect_set(struct(place, id))).id, ' ') AS recipe"
        ),
        F.expr("count_if(place = 0) AS n_rows"),
    )


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1024, digest: Digest = F.xxhash64
) -> DataFrame:
    """Return ``keep_id`` (the largest id among equal texts), ``group_size``, ``kept`` and ``text_sha256`` per row.

    Full texts of any length are compared, ignoring ASCII case; null text is treated as empty. Duplicate rows are
    each counted and get the same result. Rows with a null id are also counted, but are kept only if no row with
    the same text has an id. Other columns are ignored, and empty input returns no rows.
    """
    recipes = checkpoint(build_chunk_recipes(docs, chunk_bytes, digest)).frame
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")
    )
    joined = join_lookup(
        recipes, checkpoint(groups.filter("group_size > 1")), ["recipe"], "left"
    )
    return joined.withColumn(
        "repeat", F.expr("explode(sequence(1, n_rows))")
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "doc_id <=> coalesce(keep_id, doc_id) AS kept",
        "text_sha256",
    )

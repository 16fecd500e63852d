"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and pivot distance tables.

Each fingerprint is indexed by its Hamming distances to fixed pivots. By the triangle inequality, two
fingerprints differ by at least the largest difference between their rows of that table, so only the pairs
that pass this lower bound are verified.

Pivot distances concentrate around 32, so they make poor partition keys. Fingerprints are instead bucketed
by subsets of their bits, such that any two close ones share a bucket (``cell``), and each bucket is searched
with its own table. Fingerprints are deduplicated first, a search returns a spanning forest instead of all pairs,
and pairs that are already known to be connected are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rideshed.execution import Checkpoint, checkpoint, spread
from rideshed.llm.corpus import extract_text_fields, deduplicate_by_doc_id, without
from rideshed.llm.hashing import flag_run_starts
from rideshed.operators.components import connected_components
from rideshed.operators.lookups import join_lookup

BITS = 64
SHINGLE_SEED = 42
PIVOTS = np.array([xxh64_intdigest(b"pivot", seed) for seed in range(32)], np.uint64)
MEAN_CELL_ROWS = 64
TILE_ROWS = 512
ROWS_PER_TASK = 250_000
HASHES_PER_STEP = 65_536


def simhash(text: str, shingle_size: int) -> int:
    """Return the signed 64-bit fingerprint. Text shorter than a shingle is one shingle; text with no words gives 0."""
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. They cover the full text of any
    length, with A-Z lowercased. Null texts and texts with no words get fingerprint 0, which links like any other.
    Duplicate rows get the same result. A row with a null id can link others, but never supplies the component id.
    Other columns are ignored, and empty input returns no rows.
    """
    if shingle_size < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {BITS - 1}"
        )
    fingerprint = extract_text_fields(
        "text",
        "fingerprint long",
        lambda texts: ((simhash(t, shingle_size),) for t in texts),
    )
    hashed_df = checkpoint(
        docs.withColumns(fingerprint).select("doc_id", "fingerprint")
    ).frame
    counts_df = hashed_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")
    )
    distinct_fingerprints = checkpoint(counts_df)

    labels = label_fingerprints(distinct_fingerprints, max_distance, tile_rows)
    duplicates = distinct_fingerprints.frame.join(labels, "fingerprint", "left").filter(
        "label IS NOT NULL OR n_rows > 1"
    )
    duplicates = checkpoint(
        duplicates.selectExpr(
            "fingerprint", "doc_id", "coalesce(label, fingerprint) AS label"
        )
    ).frame
    component_ids = checkpoint(
        duplicates.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    )
    components = checkpoint(
        join_lookup(duplicates, component_ids, ["label"]).select(
            "fingerprint", "component_id"
        )
    )
    return join_lookup(hashed_df, components, ["fingerprint"], "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Apply ``deduplicate_by_doc_id``, then keep the row with the smallest id per component, with all its columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = find_near_duplicates(docs, shingle_size, max_distance).filter(
        "doc_id != component_id"
    )
    return without(docs, checkpoint(duplicates.select("doc_id")))


def build_bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    The bits are split into blocks, and each mask excludes ``max_distance`` of them. Larger inputs use more
    blocks, and therefore wider masks, to keep the buckets small.
    """
    for blocks_per_mask in range(1, 6):
        n_blocks = min(blocks_per_mask + max_distance, BITS)
        if n_fingerprints <= MEAN_CELL_ROWS * 2 ** (BITS * blocks_per_mask / n_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [
        sum(selected) for selected in combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def label_fingerprints(
    fingerprints: Checkpoint, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Assign a connected component ``label`` to each distinct ``fingerprint`` within ``max_distance`` of another.

    Skewed buckets are salted into sub-buckets of about ``tile_rows`` rows, which are first searched independently.
    This connects most of a large near-duplicate cluster. Only the remainder is then compared with its whole bucket.
    """
    masks = build_bucket_masks(fingerprints.rows, max_distance)
    bucket_keys = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks
    )
    buckets = fingerprints.frame.selectExpr(
        "fingerprint", f"explode(array({bucket_keys})) AS cell"
    )
    skewed_buckets = checkpoint(
        buckets.groupBy("cell").count().filter(f"count > {2 * tile_rows}")
    )
    buckets = join_lookup(buckets, skewed_buckets, ["cell"], "left")
    salt_expr = f"pmod(xxhash64(cell, fingerprint), ceil(count / {tile_rows}))"
    salted_df = buckets.selectExpr(
        f"xxhash64(cell, {salt_expr}) AS tile", "fingerprint"
    )
    labels = connected_components(
        _search_tiles(salted_df, fingerprints.rows * len(masks), max_distance)
    )
    if skewed_buckets.rows:
        initial_labels = checkpoint(labels.toDF("fingerprint", "label"))
        members = join_lookup(
            buckets.filter("count IS NOT NULL"), initial_labels, ["fingerprint"], "left"
        )
        members = checkpoint(
            members.selectExpr(
                "cell", "fingerprint", "coalesce(label, fingerprint) AS label"
            )
        )
        extra_edges = _search_tiles(
            *_build_unresolved_tiles(members.frame, tile_rows), max_distance
        )
        labels = connected_components(extra_edges.union(initial_labels.frame))
    return labels.toDF("fingerprint", "label")


def _build_unresolved_tiles(
    members: DataFrame, tile_rows: int
) -> tuple[DataFrame, int]:
    """Return tiles covering the unresolved pairs in each bucket, and a bound on their row count.

    A pair is resolved if both rows are in the bucket's ``core``, its most frequent ``label``. Core and non-core rows
    go to separate sub-buckets (``strip``), and each non-core sub-bucket forms a tile with every other sub-bucket.
    """
    bucket_stats = (
        members.groupBy("cell", "label")
        .count()
        .groupBy("cell")
        .agg(
            F.expr("max(struct(count, label)).label AS core"),
            F.expr(f"ceil(max(count) / {tile_rows}) AS n_core"),
            F.expr(f"ceil((sum(count) - max(count)) / {tile_rows}) AS n_rest"),
        )
    )
    bucket_stats = checkpoint(
        bucket_stats.filter("n_rest > 0"),
        n_tiles="coalesce(sum(n_rest * (n_rest + n_core)), 0)",
    )
    hash_expr = "xxhash64(fingerprint)"
    sub_buckets = join_lookup(members, bucket_stats, ["cell"]).selectExpr(
        "cell",
        "fingerprint",
        f"if(label = core, n_rest + pmod({hash_expr}, n_core), pmod({hash_expr}, n_rest)) AS strip",
        "explode(sequence(0, n_rest + if(label = core, 0, n_core) - 1)) AS partner",
    )
    tiles = sub_buckets.filter("strip != partner").selectExpr(
        "xxhash64(cell, least(strip, partner), greatest(strip, partner)) AS tile",
        "fingerprint",
    )
    return tiles, 2 * tile_rows * bucket_stats.metrics["n_tiles"]


def _search_tiles(tiles: DataFrame, n_rows: int, max_distance: int) -> DataFrame:
    """Return the ``src``, ``dst`` edges of a spanning forest of the near duplicates within each ``tile``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_ids, fingerprints in _rebatch_by_tile(batches):
            yield pa.record_batch(
                list(spanning_forest(tile_ids, fingerprints, max_distance)),
                names=["src", "dst"],
            )

    partitioned_df = spread(
        tiles, ["tile"], n_rows, ROWS_PER_TASK
    ).sortWithinPartitions("tile")
    return partitioned_df.mapInArrow(search_partition, "src long, dst long")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by tile so that no tile spans two batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        complete_tiles, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete_tiles
    yield buffer


def spanning_forest(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root fingerprints of the components within each tile, and their corresponding roots.

    Rows are sorted by their distance to the first pivot, then compared with the rows at offsets 1, 2, 3...
    until those distances differ by more than ``max_distance``.
    """
    pivot_dists = np.bitwise_count(
        fingerprints.view(np.uint64)[:, None] ^ PIVOTS
    ).astype(np.int8)
    sort_key = np.cumsum(flag_run_starts(tile_ids)) * 4 * BITS + pivot_dists[:, 0]
    order = np.argsort(sort_key)
    sort_key = sort_key[order]
    pivot_dists = pivot_dists[order]
    bits = fingerprints[order].view(np.uint64)
    window_end = np.searchsorted(sort_key, sort_key + max_distance, side="right")

    root = np.arange(len(sort_key))
    rows = np.arange(len(sort_key))
    for offset in count(1):
        rows = rows[rows + offset < window_end[rows]]
        if not len(rows):
            break
        unmerged = rows[root[rows] != root[rows + offset]]
        candidates = unmerged[
            np.abs(pivot_dists[unmerged] - pivot_dists[unmerged + offset]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        root = _union_components(root, matches, matches + offset)
    non_root = root != np.arange(len(root))
    return bits[non_root].view(np.int64), bits[root[non_root]].view(np.int64)


def _union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root

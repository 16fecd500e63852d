"""Size-balanced sharding using histogram sort (Kalé and Krishnan, ICPP 1993).

The boundary search reads only keys and sizes. Full rows are shuffled once, except for rows of a skewed key that
must be split across a boundary, which are numbered first.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rideshed.execution import checkpoint
from rideshed.functions.search import count_less_than, literal_array
from rideshed.operators.sequences import with_row_numbers

RECORD_OVERHEAD_BYTES = 8
PROBES_PER_SPLITTER = 32
TIEBREAK_BITS = 24
TURN_BITS = 40
# Caps the histogram collected to the driver. Past this limit, sort tasks grow in size rather than in number.
MAX_RANGES = 16_384


class Splitter(NamedTuple):
    """The last key of a range, and the number of rows up to and including it.

    ``blocked_by`` is the skewed key, if any, whose rows prevent the splitter from reaching its target tolerance.
    """

    key: int
    rows: int
    blocked_by: int | None


def record_size() -> Column:
    """Return the bytes a document occupies in a shard: its UTF-8 text plus a length field."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def content_key(seed: int = 0) -> Column:
    """Build a pseudorandom sort key that keeps identical texts adjacent but splittable if they overflow a shard."""
    text_hash = F.shiftleft(F.xxhash64(F.lit(seed), "text"), TIEBREAK_BITS)
    return text_hash + F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**TIEBREAK_BITS)
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = 0.002,
    task_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (the zero-based position within a shard, ordered by ``key``).

    ``key`` is a deterministic integer column that defaults to ``content_key()``; nulls sort first. Each
    boundary deviates from its target by at most ``tolerance`` of a shard's bytes, or by less than the size
    of the row that straddles the target. Each shard is sorted in ranges of about ``task_bytes``, one task
    per range, so no task has to hold an entire shard.

    Every row gets a slot, including duplicates and rows with a null id. Null text counts as zero bytes.
    Rows with the same key are ordered by id and text, and may span several shards. Small inputs or very
    long texts can leave some shards empty, and empty input returns no rows. Existing columns with the
    same names as the new ones are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key = F.coalesce(
        (content_key() if key is None else key).cast("long"), F.lit(-(2**63))
    ).alias("key")
    row = F.struct("*").dropFields("size", "shard", "slot").alias("row")
    keyed = docs.select(key, record_size().alias("size"), row).withColumn(
        "given_key", F.col("key")
    )
    sizes = checkpoint(keyed.select("key", "size"), total="coalesce(sum(size), 0)")
    total_bytes = sizes.metrics["total"]

    ranges_per_shard = max(
        1, min(-(-total_bytes // (n_shards * task_bytes)), MAX_RANGES // n_shards)
    )
    n_ranges = n_shards * ranges_per_shard
    max_shard_error = tolerance * total_bytes / n_shards
    max_range_error = total_bytes / n_ranges / 4
    targets = [
        (
            total_bytes * i / n_ranges,
            max_range_error if i % ranges_per_shard else max_shard_error,
        )
        for i in range(1, n_ranges)
    ]
    splitters = find_splitters(sizes.frame, targets) if sizes.rows else []
    if any(splitter.blocked_by is not None for splitter in splitters):
        keyed = _split_skewed_keys(keyed, splitters)
        splitters = find_splitters(
            checkpoint(keyed.select("key", "size")).frame, targets
        )

    row_offsets = [0, *(splitter.rows for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[index - index % ranges_per_shard]
        for index, offset in enumerate(row_offsets)
    ]
    upper_bounds = [splitter.key for splitter in splitters]
    with_range = keyed.withColumn(
        "range", count_less_than(upper_bounds, F.col("key"), "long")
    )
    row_number = F.row_number().over(
        Window.partitionBy("range").orderBy("given_key", "row.doc_id", "row.text")
    )
    return with_range.repartitionById(n_ranges, "range").select(
        "row.*",
        "size",
        F.expr(f"int(range div {ranges_per_shard}) AS shard"),
        (F.get(literal_array(slot_offsets, "long"), "range") + row_number - 1).alias(
            "slot"
        ),
    )


def _split_skewed_keys(keyed: DataFrame, splitters: list[Splitter]) -> DataFrame:
    """Remap ``key``, preserving order, so that each row of a skewed key blocking a splitter gets a unique key.

    All other rows keep only their position relative to the splitters, which is enough to recompute the splitters.
    """
    skewed_keys = {splitter.blocked_by for splitter in splitters} - {None}
    is_skewed = F.col("key").isin(sorted(skewed_keys))
    # A unique salt lets the range sort distribute identical rows. Checkpoint it so task retries cannot change it.
    salted = checkpoint(
        keyed.filter(is_skewed).withColumn("mark", F.monotonically_increasing_id())
    ).frame
    numbered = with_row_numbers(
        salted.orderBy("key", "row.doc_id", "row.text", "mark").drop("mark"),
        "turn",
        first=1,
    )
    combined = (
        keyed.filter(~is_skewed).withColumn("turn", F.lit(0)).unionByName(numbered)
    )
    bin_id = count_less_than(
        sorted(skewed_keys.union(splitter.key for splitter in splitters)),
        F.col("key"),
        "long",
    )
    return combined.withColumn(
        "key", F.shiftleft(bin_id.cast("long"), TURN_BITS) + F.col("turn")
    ).drop("turn")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet to a new directory, partitioned as ``shard=<n>``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes: DataFrame, targets: list[tuple[float, float]]
) -> list[Splitter]:
    """For each ascending ``(target_bytes, max_error)``, find a ``key`` whose cumulative ``size`` is near the target.

    Each pass builds an exact histogram of bytes between adjacent probes. Any bin containing a missed target is
    then subdivided between its observed minimum and maximum keys.
    """
    probes: set[int] = set()
    while True:
        histogram = sizes.groupBy(
            count_less_than(sorted(probes), F.col("key"), "long").alias("cell")
        ).agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
        _, min_keys, max_keys, bin_bytes, bin_rows = zip(*sorted(histogram.collect()))
        cumulative_bytes, cumulative_rows = list(accumulate(bin_bytes)), list(
            accumulate(bin_rows)
        )

        probes, splitters, bins_to_refine = set(), [], {}
        for target_bytes, max_error in targets:
            bin_id = bisect_right(cumulative_bytes, target_bytes, hi=len(max_keys) - 1)
            edges = (max(bin_id - 1, 0), bin_id)
            error, nearest = min(
                (abs(cumulative_bytes[edge] - target_bytes), edge) for edge in edges
            )
            is_blocked = (
                error > max_error
                and min_keys[bin_id] == max_keys[bin_id]
                and bin_rows[bin_id] > 1
            )
            splitters.append(
                Splitter(
                    max_keys[nearest],
                    cumulative_rows[nearest],
                    max_keys[bin_id] if is_blocked else None,
                )
            )
            probes.update(max_keys[edge] for edge in edges)
            if error > max_error and min_keys[bin_id] < max_keys[bin_id]:
                bins_to_refine[bin_id] = (
                    bins_to_refine.get(bin_id, 0) + PROBES_PER_SPLITTER
                )
        if not bins_to_refine:
            return splitters
        for bin_id, n_probes in bins_to_refine.items():
            probes.update(
                min_keys[bin_id] + (max_keys[bin_id] - min_keys[bin_id]) * i // n_probes
                for i in range(n_probes)
            )

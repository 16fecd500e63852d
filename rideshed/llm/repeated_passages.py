"""Substring deduplication by prefix doubling (after Karp, Miller and Rosenberg, STOC 1972).

A window can only repeat if both its halves do. Short windows are compared first, and only those that repeat
are extended to twice the length, until no candidates remain or the target length is reached.

The texts are written once, in bucketed blocks, and never shuffled. At each level, a block sends the keys of its
distinct candidates as requests to hash partitions (the ``mailbox`` column), and the responses carry one or two
flag bits per key. Even a passage shared by a third of the corpus therefore costs only one key per block.
Candidate-filtering levels use 32-bit keys, since a collision only carries a false positive to the next level.
Exact levels use 96 bits.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rideshed.execution import checkpoint, union_all
from rideshed.llm.hashing import SPLITMIX_MULTIPLIER, flag_run_starts, window_hashes
from rideshed.session import make_scratch_path

BLOCK_BYTES = 6 * 2**20
MAX_SEED_LENGTH = 6
MAX_BUCKETS = 100_000
MAX_DOC_ID = 2**63 - 1
REQUEST_SCHEMA = "mailbox long, block long, candidates binary, keys binary, checks binary, ids binary"
RESPONSE_SCHEMA = "mailbox long, block long, candidates binary, n_keys long, shared binary, earlier binary"
SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
CLEANED_SCHEMA = "doc_id long, n_words long, n_removed long, text string, removed array<struct<start: long, end: long>>"


class Level(NamedTuple):
    """A comparison pass over windows of ``length`` words. An ``exact`` level also identifies first occurrences."""

    length: int
    exact: bool


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove repeated passages, keeping the first occurrence of each.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text`` and the ``removed`` word ranges for
    each input row.

    A word is removed if it lies in a sequence of ``window`` words that also starts earlier in the input: in a
    document with a smaller id, or earlier in the same text. Any longer repeat consists of such sequences, so
    doubling can stop at ``window``. Words are split on ASCII whitespace and compared without normalization;
    the remaining words are joined with single spaces.

    Null and empty texts have no words, and long texts are neither split nor truncated. Null ids sort last. Rows
    with the same id are ordered by input position, so only one of two duplicate rows keeps its passages. Other
    columns are ignored, and empty input returns no rows. A task needs about 25 times ``block_bytes`` of memory.
    """
    corpus = _Corpus(docs, block_bytes)
    *_, (level, responses_df) = corpus.compare(_build_levels(window))

    def deduplicate_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(rows)
        return block.without_windows(
            np.flatnonzero(block.outcome(level, responses).seen_before), level.length
        )

    return corpus.with_replies(responses_df, deduplicate_block, CLEANED_SCHEMA)


def find_longest_repeats(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the documents that repeat an earlier passage, each with the length of its longest repeat.

    The length, ``n_words``, is rounded down to ``window`` times 2^k. Doubling continues until no candidates
    remain. Nulls, empty texts and duplicate ids are handled as in ``remove_repeated_passages``.
    """
    corpus = _Corpus(docs, block_bytes)

    def find_docs_with_repeats(level: Level, responses_df: DataFrame) -> DataFrame:
        def find_in_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
            block = _Block(rows)
            doc_indices = np.unique(
                block.owners[block.outcome(level, responses).seen_before]
            )
            return pa.table({"doc_id": block.ids.take(doc_indices)})

        return corpus.with_replies(
            responses_df, find_in_block, "doc_id long"
        ).withColumn("n_words", F.lit(level.length))

    levels = chain(
        _build_levels(window),
        (Level(window << doublings, True) for doublings in count(1)),
    )
    repeats_df = union_all(
        find_docs_with_repeats(level, df)
        for level, df in corpus.compare(levels)
        if level.exact
    )
    return repeats_df.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))


def _build_levels(window: int) -> list[Level]:
    if window < 1:
        raise ValueError("a window has at least one word")
    levels = [Level(window, True)]
    while levels[0].length > MAX_SEED_LENGTH:
        levels.insert(0, Level((levels[0].length + 1) // 2, False))
    return levels


class _Corpus:
    """Documents grouped into blocks and bucketed, so cogrouping with responses does not shuffle the texts."""

    def __init__(self, docs: DataFrame, block_bytes: int):
        def assign_block_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_block = TaskContext.get().partitionId() << 32
            bytes_seen = 0
            for batch in filter(len, batches):
                offsets = bytes_seen + np.cumsum(
                    pc.binary_length(batch["text"]).to_numpy() + 8, dtype=np.int64
                )
                bytes_seen = offsets[-1]
                columns = [
                    *batch.columns,
                    offsets,
                    first_block + offsets // block_bytes,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "text", "offset", "block"]
                )

        texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "binary(coalesce(string(text), '')) AS text"
        )
        self.blocks = _write_bucketed(
            texts.mapInArrow(
                assign_block_ids, "doc_id long, text binary, offset long, block long"
            )
        )
        bytes_by_task = self.blocks.groupBy(F.shiftright("block", 32)).agg(
            F.max("offset").alias("n_bytes")
        )
        total_bytes = bytes_by_task.agg(F.expr("coalesce(sum(n_bytes), 0)")).first()[0]
        self.n_mailboxes = max(
            total_bytes // block_bytes + 1,
            4 * docs.sparkSession.sparkContext.defaultParallelism,
        )

    def compare(self, levels: Iterable[Level]) -> Iterator[tuple[Level, DataFrame]]:
        """Yield each level with its responses. A level with no candidates is marked exact and ends the iteration."""
        previous = None
        for level in levels:
            requests_df = self._letters(level, previous)
            responses = checkpoint(
                requests_df.groupBy("mailbox").applyInArrow(
                    _flag_duplicate_keys, RESPONSE_SCHEMA
                )
            )
            if not responses.rows:
                yield Level(level.length, True), responses.frame
                return
            previous = level, responses.frame
            yield previous

    def with_replies(
        self, responses_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        return (
            self.blocks.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(func, schema)
        )

    def _letters(
        self, level: Level, previous: tuple[Level, DataFrame] | None
    ) -> DataFrame:
        n_partitions = self.n_mailboxes

        def build_seed_requests(rows: pa.Table) -> pa.Table:
            block = _Block(rows)
            return block.letters(level, block.room >= level.length, n_partitions)

        if previous is None:
            return self.blocks.groupBy("block").applyInArrow(
                build_seed_requests, REQUEST_SCHEMA
            )
        previous_level, responses_df = previous

        def build_extended_requests(rows: pa.Table, responses: pa.Table) -> pa.Table:
            block = _Block(rows)
            repeated = block.outcome(previous_level, responses).repeated
            both_halves_repeat = repeated & np.roll(
                repeated, previous_level.length - level.length
            )
            return block.letters(
                level, both_halves_repeat & (block.room >= level.length), n_partitions
            )

        return self.with_replies(responses_df, build_extended_requests, REQUEST_SCHEMA)


def _write_bucketed(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, bucketed by ``block``, and read it back.

    Bucketing requires a catalog table, so one is created temporarily.
    """
    spark = df.sparkSession
    name = f"rideshed_blocks_{uuid.uuid4().hex}"
    n_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS)
    writer = df.write.format("parquet").options(
        path=make_scratch_path(spark, "blocks"), compression="zstd"
    )
    writer.bucketBy(n_buckets, "block").saveAsTable(name)
    bucketed_df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


class _Windows(NamedTuple):
    """Candidate windows sorted by hash, then position. ``first`` marks the first window with each hash."""

    starts: np.ndarray
    first: np.ndarray
    hashes: list[np.ndarray]


class _DuplicateFlags(NamedTuple):
    """Flags for the window starting at each word: whether it occurs elsewhere and, at exact levels, earlier."""

    repeated: np.ndarray
    seen_before: np.ndarray


class _Block:
    """The word hashes of a block's documents, concatenated into one array in document order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
        self.number = rows["block"][0].as_py()
        self.ids = rows["doc_id"]
        self.texts = rows["text"].to_pylist()
        word_hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in self.texts
        ]
        self.words = np.concatenate(word_hashes)
        self.bounds = np.cumsum([0, *map(len, word_hashes)])
        self.owners = np.repeat(
            np.arange(len(word_hashes), dtype=np.int32), np.diff(self.bounds)
        )
        self.room = (self.bounds[1:][self.owners] - np.arange(len(self.words))).astype(
            np.int32
        )

    def _windows(self, level: Level, candidates: np.ndarray) -> _Windows:
        starts = np.flatnonzero(candidates)
        hashes = [window_hashes(self.words, level.length)[starts]]
        if level.exact:
            hashes.append(
                window_hashes(self.words, level.length, SPLITMIX_MULTIPLIER)[starts]
            )
        order = np.lexsort(hashes[::-1]) if level.exact else np.argsort(hashes[0])
        hashes = [hash_values[order] for hash_values in hashes]
        return _Windows(starts[order], flag_run_starts(*hashes), hashes)

    def letters(
        self, level: Level, candidates: np.ndarray, n_partitions: int
    ) -> pa.Table:
        """Pack the distinct candidate keys into one request per hash partition.

        The first request also carries the bitmap of candidate windows.
        """
        starts, is_first, hashes = self._windows(level, candidates)
        partition_ids = (hashes[0][is_first] >> 32) * np.uint64(n_partitions) >> 32
        offsets = np.flatnonzero(flag_run_starts(partition_ids))

        def pack_by_partition(values: np.ndarray) -> pa.Array:
            return pa.array(
                [
                    values[start:end].tobytes()
                    for start, end in pairwise([*offsets, None])
                ],
                pa.binary(),
            )

        nulls = pa.nulls(len(offsets), pa.binary())
        doc_ids = self.ids.fill_null(MAX_DOC_ID).to_numpy()
        columns = {
            "mailbox": partition_ids[offsets].astype(np.int64),
            "block": np.full(len(offsets), self.number),
            "candidates": pa.array(
                [
                    None if offset else np.packbits(candidates).tobytes()
                    for offset in offsets
                ],
                pa.binary(),
            ),
            "keys": pack_by_partition(hashes[0][is_first].astype(np.uint32)),
            "checks": pack_by_partition(hashes[1][is_first]) if level.exact else nulls,
            "ids": (
                pack_by_partition(doc_ids[self.owners[starts[is_first]]])
                if level.exact
                else nulls
            ),
        }
        return pa.table(columns)

    def outcome(self, level: Level, responses: pa.Table) -> _DuplicateFlags:
        """Compute each window's duplicate flags from the responses and the repeats within this block."""
        flags = _DuplicateFlags(
            np.zeros(len(self.words), bool), np.zeros(len(self.words), bool)
        )
        if not len(responses):
            return flags
        responses = responses.sort_by("mailbox").to_pydict()
        starts, is_first, _ = self._windows(
            level, _unpack_bits(responses["candidates"][0], len(self.words))
        )
        shared, earlier = (
            np.concatenate(
                list(map(_unpack_bits, responses[column], responses["n_keys"]))
            )[np.cumsum(is_first) - 1]
            for column in ("shared", "earlier")
        )
        flags.repeated[starts] = shared | _is_duplicated(is_first)
        flags.seen_before[starts] = earlier | ~is_first
        return flags

    def without_windows(self, starts: np.ndarray, length: int) -> pa.Table:
        """Return the documents with all words covered by the given windows removed."""
        deltas = np.zeros(len(self.words) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + length] -= 1
        removal_masks = np.split(np.cumsum(deltas[:-1]) > 0, self.bounds[1:-1])
        texts, removed_spans = [], []
        for text, mask in zip(self.texts, removal_masks):
            words, edges = (
                text.split(),
                np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist(),
            )
            retained_spans = zip([0, *edges[1::2]], [*edges[::2], None])
            texts.append(
                b" ".join(
                    chain.from_iterable(
                        words[start:end] for start, end in retained_spans
                    )
                )
            )
            removed_spans.append(list(zip(edges[::2], edges[1::2])))
        columns = {
            "doc_id": self.ids,
            "n_words": np.diff(self.bounds),
            "n_removed": pa.array(map(np.count_nonzero, removal_masks), pa.int64()),
            "text": pa.array(texts, pa.string()),
            "removed": pa.array(removed_spans, pa.list_(SPAN_TYPE)),
        }
        return pa.table(columns)


def _flag_duplicate_keys(letters: pa.Table) -> pa.Table:
    """Flag whether each key is duplicated and whether it occurs in an earlier document.

    ``letters`` holds the requests for one hash partition.
    """
    letters = letters.sort_by("block")

    def decode_column(column: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(letters[column].to_pylist()), dtype)

    keys = decode_column("keys", np.uint32)
    if letters["checks"].null_count:
        order = np.argsort(keys)
        is_first = flag_run_starts(keys[order])
    else:
        check_hashes = decode_column("checks", np.uint64)
        order = np.lexsort([decode_column("ids", np.int64), check_hashes, keys])
        is_first = flag_run_starts(keys[order], check_hashes[order])
    n_keys = (
        pc.binary_length(letters["keys"]).to_numpy().astype(np.int64) // keys.itemsize
    )

    def pack_flags(sorted_flags: np.ndarray) -> list[bytes]:
        flags = np.empty_like(sorted_flags)
        flags[order] = sorted_flags
        return [
            np.packbits(part).tobytes()
            for part in np.split(flags, np.cumsum(n_keys)[:-1])
        ]

    metadata = {name: letters[name] for name in ("mailbox", "block", "candidates")}
    return pa.table(
        {
            **metadata,
            "n_keys": n_keys,
            "shared": pack_flags(_is_duplicated(is_first)),
            "earlier": pack_flags(~is_first),
        }
    )


def _is_duplicated(is_first: np.ndarray) -> np.ndarray:
    """Flag sorted rows that belong to a run of two or more, given a mask of run starts."""
    return ~(is_first & np.roll(is_first, -1))


def _unpack_bits(bits: bytes, n_bits: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=n_bits).view(bool)

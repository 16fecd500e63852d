"""Pack a task's rows into columnar batches, which shuffle far fewer bytes than individual rows."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 32 * 1024 * 1024


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_grouped_chunks(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield size-bounded chunks in which rows with equal keys are contiguous, along with the group offsets."""
    for chunk in _iter_chunks(batches):
        indexed = pa.table(chunk.select(keys)).append_column(
            "_row", pa.array(np.arange(len(chunk)))
        )
        groups = (
            indexed.group_by(keys, use_threads=False)
            .aggregate([("_row", "list")])["_row_list"]
            .combine_chunks()
        )
        yield chunk.take(groups.flatten()), groups.offsets


def to_parcels(key: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each chunk by ``key`` and serialize each group's other columns as Parquet bytes in ``parcel``."""
    for chunk, offsets in _iter_grouped_chunks(batches, [key]):
        values = pa.table(chunk.drop_columns(key))
        payloads = []
        for start, end in pairwise(offsets.to_pylist()):
            sink = pa.BufferOutputStream()
            pq.write_table(
                values[start:end],
                sink,
                compression="zstd",
                write_statistics=False,
                store_schema=False,
            )
            payloads.append(sink.getvalue().to_pybytes())
        yield pa.record_batch({key: chunk[key].take(offsets[:-1]), "parcel": payloads})


def deserialize_batches(payloads: Iterable[bytes], schema: pa.Schema) -> pa.RecordBatch:
    """Deserialize Parquet payloads into a single record batch, which is empty if there are no payloads."""
    tables = (
        pq.ParquetFile(pa.BufferReader(payload)).read(use_threads=False).cast(schema)
        for payload in payloads
    )
    batches = [batch for table in tables for batch in table.to_batches()]
    return (
        pa.concat_batches(batches)
        if batches
        else pa.RecordBatch.from_pylist([], schema)
    )


def collect_lists_by_key(
    keys: list[str], value_cols: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each chunk by ``keys`` and collect each of ``value_cols`` into one list per group."""
    for chunk, offsets in _iter_grouped_chunks(batches, keys):
        key_arrays = {name: chunk[name].take(offsets[:-1]) for name in keys}
        yield pa.record_batch(
            key_arrays
            | {
                name: pa.ListArray.from_arrays(offsets, chunk[name])
                for name in value_cols
            }
        )

"""Tests for content-defined chunking and exact deduplication against direct text comparison."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rideshed.llm.exact_duplicates import split_into_chunks, find_exact_duplicates
from tests.llm.corpora import generate_edge_case_texts, documents, generate_text
from tests.support.compare import assert_rows_equal


def test_chunks_round_trip_and_are_stable_after_insertion():
    data = generate_text(random.Random(1), 20_000).encode()
    chunks = split_into_chunks(data, 256)
    assert b"".join(chunks) == data and all(
        64 <= len(chunk) <= 2048 for chunk in chunks[:-1]
    )
    assert len(set(chunks) - set(split_into_chunks(b"inserted " + data, 256))) <= 3


@pytest.mark.parametrize("data", [b"", b"a", b"\0" * 9000, b"a" * 9000], ids=range(4))
def test_low_entropy_input_respects_chunk_size_bounds(data):
    chunks = split_into_chunks(data, 256)
    assert (
        b"".join(chunks) == data
        and max(map(len, chunks)) <= 2048
        and len(chunks) <= len(data) // 64 + 1
    )


@pytest.mark.parametrize(
    "digest",
    [F.xxhash64, lambda chunk: F.xxhash64(chunk) % 3],
    ids=["strong", "colliding"],
)
def test_duplicate_groups_match_direct_text_comparison(spark, digest):
    rng = random.Random(2)
    texts = [
        *generate_edge_case_texts(rng),
        "É",
        "é",
        "a b",
        "b a",
        "a  b",
        *[generate_text(rng, 200)] * 20,
    ]
    texts += [texts[9].upper(), texts[9] + ".", texts[-1].title()]
    rows = [
        *enumerate(texts),
        (5, "one"),
        (5, "other"),
        (None, "one"),
        (None, "nameless"),
        (None, "nameless"),
    ]

    expected = []
    normalized_rows = [(doc_id, (text or "").encode().lower()) for doc_id, text in rows]
    for doc_id, data in normalized_rows:
        group_ids = [
            other_id for other_id, other_data in normalized_rows if other_data == data
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                doc_id == keep_id,
                hashlib.sha256(data).hexdigest(),
            )
        )
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows), 128, digest), expected
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()

"""Tests for substring deduplication by prefix doubling against a brute-force sliding window."""

import random
import re

import pytest

from rideshed.llm.repeated_passages import (
    find_longest_repeats,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    generate_edge_case_texts,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support.compare import assert_rows_equal, collect_rows


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        cleaned_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                cleaned_text,
                sorted(removed_positions),
            )
        )
    return results


@pytest.mark.parametrize(("window", "block_bytes"), [(20, 2000), (13, 10**6)])
def test_removal_matches_brute_force(spark, window, block_bytes):
    rng = random.Random(window)
    passage = generate_text(rng, 60, "cc").split()
    texts = [
        f"{generate_text(rng, 30)} {' '.join(passage[n % 7 : n % 7 + 10 + n])} {generate_text(rng, n % 3)}"
        for n in range(30)
    ]
    texts += [
        " ".join(rng.choices("ab", [9, 1], k=200)) for _ in range(10)
    ] + generate_edge_case_texts(rng)
    texts += [
        texts[-1][-900:],
        " ".join(passage[:10]),
        " ".join(passage[10:20]),
        " ".join(passage).upper(),
    ]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    rows += [(None, " ".join(passage)), *[(77, generate_text(rng, 500))] * 2]

    actual = collect_rows(
        remove_repeated_passages(documents(spark, rows), window, block_bytes)
    )
    expanded_rows = [
        (*row, [pos for span in spans for pos in range(span["start"], span["end"])])
        for *row, spans in actual
    ]
    assert_rows_equal(expanded_rows, brute_force(rows, window))


def test_text_is_unchanged_and_not_shuffled_without_candidates(spark):
    text = " ".join(map(str, range(50)))
    cleaned = remove_repeated_passages(documents(spark, [(1, text)]))
    assert get_physical_plan(cleaned).count(
        "Exchange"
    ) == 1 and "Bucketed: true" in get_physical_plan(cleaned)
    assert collect_rows(cleaned) == [(1, 50, 0, text, [])]


def test_doubling_continues_until_no_repeats_remain(spark):
    words = [str(n) for n in range(40)]
    docs = documents(spark, enumerate(" ".join(words[:n]) for n in (40, 23, 24, 6, 5)))
    assert_rows_equal(
        find_longest_repeats(docs, window=6, block_bytes=100),
        [(1, 12), (2, 24), (3, 6)],
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()

"""Tests for the positional index and benchmark decontamination against a brute-force sliding window."""

import random
import re

import pytest

from rideshed.llm.decontamination import measure_contamination, drop_contaminated
from rideshed.llm.positional_index import PositionalIndex
from tests.llm.corpora import (
    generate_edge_case_texts,
    documents,
    deduplicate_by_id,
    generate_text,
)
from tests.support.compare import assert_rows_equal, create_df, collect_rows

BENCHMARK_SCHEMA = "item_id long, text string"
RNG = random.Random(1)
QUESTION = generate_text(RNG, 30, "bb").split()
SWAPPED_WORDS_TEXT = " ".join(
    [*QUESTION[:4], QUESTION[5], QUESTION[4], *QUESTION[6:10]]
)
BENCHMARK = [
    (9, " ".join(QUESTION)),
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[15:])),
    (11, "Éé ß"),
    (12, "ONE"),
    (13, "ha " * 12),
    (14, "?!"),
    (15, None),
    (None, "nameless item"),
]
CONTAMINATED_TEXTS = [
    f"{generate_text(RNG, 3000)} {', '.join(QUESTION[3:27])} {generate_text(RNG, 70)} {' '.join(QUESTION[:10])}",
    " ".join(QUESTION[:9]),
    " ".join([*QUESTION[:8], "x", *QUESTION[9:18]]),
    "éé ß, a nameless item",
    "ha " * 9,
    "red green blue; blue x red x green",
]
ROWS = [
    *enumerate(generate_edge_case_texts(RNG) + CONTAMINATED_TEXTS),
    (99, SWAPPED_WORDS_TEXT),
    (5, "one"),
    (6, "A"),
    (None, "one"),
]


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


@pytest.fixture(scope="module")
def index(spark):
    return PositionalIndex.build(documents(spark, ROWS))


def test_index_contains_every_word_and_end_marker(index):
    texts = deduplicate_by_id(ROWS).items()
    expected = [
        (doc_id, *posting)
        for doc_id, text in texts
        for posting in enumerate([*words(text), ""])
    ]
    assert sorted(collect_rows(index.postings)) == sorted(expected)


def test_hits_match_brute_force_and_swapped_words_are_only_near_matches(spark, index):
    item_ids_by_ngram = {}
    for item_id, text in BENCHMARK:
        for start in range(max(len(words(text)) - 9, 1) if words(text) else 0):
            item_ids_by_ngram.setdefault(
                tuple(words(text)[start : start + 10]), set()
            ).add(item_id)
    expected = []
    for doc_id, text in deduplicate_by_id(ROWS).items():
        doc_words = words(text)
        hit_positions = set()
        hit_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(doc_words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(doc_words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    hit_item_ids.update(map(str, matched_ids - {None}))
        expected.append(
            (
                doc_id,
                len(doc_words),
                len(hit_positions),
                sorted(hit_item_ids),
                bool(hit_positions),
            )
        )

    report = collect_rows(
        measure_contamination(index, create_df(spark, BENCHMARK_SCHEMA, BENCHMARK))
    )
    assert_rows_equal([(*row[:4], row[5]) for row in report], expected)
    assert (99, 10, 0, [], ["9"], False) in report and ["10", "9"] in [
        row[3] for row in report
    ]


def test_proximity_search_reports_distance_without_broadcast_joins(
    spark, index, nothing_is_small
):
    phrases = create_df(spark, "phrase string", [("red green",), ("red absent",)])
    matches = index.search(phrases, slop=1).select("phrase", "start", "distance")
    assert_rows_equal(matches, [("red green", 0, 0), ("red green", 6, 1)])


def test_persisted_index_can_be_reused_for_new_benchmark(spark, tmp_path):
    docs = documents(spark, [(1, "red green blue"), (2, "green red"), (3, None)])
    index_path = str(tmp_path / "index")
    PositionalIndex.build(docs, index_path)
    report = measure_contamination(
        PositionalIndex.open(docs, index_path),
        create_df(spark, BENCHMARK_SCHEMA, [(4, "Red, green")]),
    )
    assert_rows_equal(
        report.select("doc_id", "n_words", "n_hit"), [(1, 3, 2), (2, 2, 0), (3, 0, 0)]
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(
        spark, [(1, "the one"), (2, "none"), (2, "none"), (3, None), (None, "none")]
    )
    assert_rows_equal(
        drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, BENCHMARK)),
        docs.filter("doc_id > 1").distinct(),
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_handles_empty_inputs(spark, rows):
    report = measure_contamination(
        PositionalIndex.build(documents(spark, rows)),
        create_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert collect_rows(report) == [(1, 2, 0, [], [], False)] * len(rows)

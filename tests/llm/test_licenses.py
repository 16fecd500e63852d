"""Tests for patience diff alignment and license detection on synthetic documents."""

import random
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from rideshed.llm import license_templates as wording
from rideshed.llm.licenses import (
    align,
    longest_increasing_subsequence,
    plain_words,
    scan_licenses,
)
from tests.llm.corpora import documents, generate_text
from tests.support.compare import collect_rows

SEQUENCES = st.lists(st.integers(0, 8), max_size=9)


@settings(deadline=None, database=None)
@given(SEQUENCES)
def test_longest_increasing_subsequence_matches_brute_force(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    subsequences = (
        list(seq)
        for length in range(len(values) + 1)
        for seq in combinations(values, length)
    )
    increasing = [seq for seq in subsequences if seq == sorted(set(seq))]
    assert actual in increasing and len(actual) == len(increasing[-1])


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_align_pairs_equal_words_in_order(text, template):
    aligned = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in aligned
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(aligned)
    )
    assert len(align(text, text)) == len(text)


def test_align_matches_repeated_words_between_anchors():
    assert align("the cat x the dog".split(), "the cat the dog".split()) == [
        (0, 0),
        (1, 1),
        (3, 2),
        (4, 3),
    ]


def test_distinguishes_each_template_from_similar_licenses(spark):
    templates = wording.standard_templates()
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 30)}\n# {t.text.upper().replace(chr(10), ' // ')}\n{generate_text(rng, 30)}"
        for t in templates
    ]
    actual = scan_licenses(documents(spark, enumerate(texts))).selectExpr(
        "license", "coverage", "matches.first_word"
    )
    assert collect_rows(actual) == [
        (template.license, 1, [30]) for template in templates
    ]


def test_handles_edited_scattered_repeated_and_edge_case_texts(spark):
    rng = random.Random(2)
    grant_words = wording.MIT_GRANT.split()
    cases = [
        (
            wording.MIT_GRANT.replace("any person", "anybody at Example Ltd").replace(
                "merge, ", ""
            ),
            ["MIT"],
        ),
        (" ".join(grant_words[: len(grant_words) // 2]), []),
        (" ".join(rng.sample(grant_words, len(grant_words))), []),
        (f"All {generate_text(rng, 9)} rights {generate_text(rng, 9)} reserved", []),
        ("Licensed under the Example License", []),
        ("All rights reserved. " * 500, ["LicenseRef-All-Rights-Reserved"]),
        (f"{generate_text(rng, 40_000)} Released under the MIT License.", ["MIT"]),
        (f"Licensed under CC BY-NC 4.0. {wording.ISC_GRANT}", ["ISC", "CC-BY-NC-4.0"]),
        ("SPDX-License-Identifier: MIT SPDX-License-Identifier: ISC", ["MIT", "ISC"]),
        ("", []),
        (None, []),
        (None, []),
    ]
    scanned = scan_licenses(documents(spark, [(None, text) for text, _ in cases]))
    actual = collect_rows(
        scanned.select("matches.license", "license", "coverage").toDF(
            "all", "best", "coverage"
        )
    )
    assert [license_ids for license_ids, *_ in actual] == [
        license_ids for _, license_ids in cases
    ]
    assert 0.9 < actual[0][2] < 1 and actual[-1] == ([], None, 0)


def test_template_suppressed_by_overlap_still_matches_elsewhere(spark):
    bsd2 = wording.BSD_CLAUSES
    bsd3 = f"{wording.BSD_CLAUSES} {wording.BSD_THIRD_CLAUSE}"
    filler = generate_text(random.Random(3), 300)
    both_bsd_ids = ["BSD-3-Clause", "BSD-2-Clause"]
    cases = [
        (f"{bsd3} {filler} {bsd2}", both_bsd_ids),
        (f"{bsd3} {bsd2}", both_bsd_ids),
        (f"{bsd2} {bsd3}", both_bsd_ids),
        (f"{bsd3} {filler} {bsd3} {bsd2} {filler} {bsd2}", both_bsd_ids),
        (f"{bsd3} {filler} {bsd3}", ["BSD-3-Clause"]),
        (
            f"Licensed under the MIT License. {wording.APACHE_HEADER}",
            ["Apache-2.0", "MIT"],
        ),
    ]
    scanned = scan_licenses(documents(spark, [(None, text) for text, _ in cases]))
    actual = collect_rows(scanned.select("matches.license", "matches.coverage"))
    assert actual == [(license_ids, [1] * len(license_ids)) for _, license_ids in cases]


def test_detects_long_license_body_without_notice(spark):
    license_ids = [
        "Apache-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    templates = wording.standard_templates()
    license_words = [
        max(
            (plain_words(t.text) for t in templates if t.license == license_id), key=len
        )
        for license_id in license_ids
    ]
    bodies = [
        b" ".join(words[: len(words) * 85 // 100]).decode() for words in license_words
    ]
    actual = scan_licenses(documents(spark, enumerate(bodies))).selectExpr(
        "matches.license", "round(coverage, 2)"
    )
    assert (
        collect_rows(actual) == [([license_id], 0.85) for license_id in license_ids]
        and min(map(len, license_words)) > 1000
    )


def test_modified_conditions_after_grant_reduce_coverage(spark):
    disclaimer = wording.MIT_REMAINING_TEXT[wording.MIT_REMAINING_TEXT.index(".") + 1 :]
    # The payment condition is synthetic test data.
    texts = [
        f"{wording.MIT_GRANT} {suffix}"
        for suffix in (wording.MIT_REMAINING_TEXT, f"Pay us yearly. {disclaimer}")
    ]
    original, modified = collect_rows(
        scan_licenses(documents(spark, enumerate(texts))).select(
            "matches.license", "coverage"
        )
    )
    assert (
        original == (["MIT"], 1) and modified[0] == ["MIT"] and 0.8 < modified[1] < 0.9
    )


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()

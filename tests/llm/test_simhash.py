"""Tests for SimHash fingerprints and connected components against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rideshed.execution import checkpoint
from rideshed.llm import simhash as operator
from rideshed.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    find_near_duplicates,
    simhash,
    spanning_forest,
)
from tests.llm.corpora import generate_edge_case_texts, documents, generate_text
from tests.support.compare import assert_rows_equal, create_df, collect_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, edges) -> dict[int, frozenset]:
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                components[src] | components[dst], components[src] | components[dst]
            )
    return components


def find_close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in combinations(set(fingerprints), 2)
        if (left ^ right).bit_count() <= max_distance
    ]


def flip_random_bits(rng: random.Random, fingerprint: int, n_bits: int) -> int:
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_simhash_matches_reference_implementation():
    rng = random.Random(1)
    for text in [
        *generate_edge_case_texts(rng)[:-1],
        *(generate_text(rng, n_words) for n_words in range(8)),
    ]:
        assert simhash(text or "", 4) % 2**64 == reference_simhash(text)
    assert simhash("a " * 66_000 + "b " * 67_000, 4) == simhash("b b b b", 4)


@pytest.mark.parametrize("n_fingerprints", [1, 10**7, 10**11])
@pytest.mark.parametrize("distance", [0, 4, 7])
def test_fingerprints_within_hamming_distance_share_a_bucket(n_fingerprints, distance):
    masks = build_bucket_masks(n_fingerprints, distance)
    rng = random.Random(2)
    differences = [flip_random_bits(rng, 0, distance) for _ in range(300)]
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )


def test_pivot_pruning_preserves_connected_components():
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(rng, rng.choice(fingerprints), rng.randint(3, 5))
        )
    forest = spanning_forest(
        np.zeros(len(fingerprints), int),
        np.array(fingerprints, np.uint64).view(np.int64),
        4,
    )
    edges = list(zip(*(endpoints.view(np.uint64).tolist() for endpoints in forest)))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )
    assert len(edges) < len(fingerprints)


def test_components_match_brute_force_with_skewed_buckets(spark):
    rng = random.Random(4)
    words = generate_text(rng, 300).split()
    texts = generate_edge_case_texts(rng)[:-1] + [
        generate_text(rng, 50) for _ in range(40)
    ]
    for _ in range(150):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        texts.append(" ".join(words))
    rows = [*enumerate(texts), (5, "one"), (None, texts[-1]), (None, "nameless")]

    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = reference_components(fingerprints, find_close_pairs(fingerprints, 4))
    expected = []
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fingerprint] and other_id is not None
        ]
        expected.append(
            (
                doc_id,
                (fingerprint + 2**63) % 2**64 - 2**63,
                min(member_ids, default=None),
            )
        )
    assert max(map(len, components.values())) > 10
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), tile_rows=2), expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    # All fingerprints share buckets. The cluster varies in 11 bits, and each outlier is a near duplicate of one member only.
    rng = random.Random(5)
    free_bits = [1 << bit for bit in range(64) if bit % 5]
    cluster = [
        sum(bits)
        for n_bits in range(12)
        for bits in combinations(free_bits[:11], n_bits)
    ]
    outliers = [
        rng.choice(cluster) + sum(free_bits[start : start + 4])
        for start in range(11, 31, 4)
    ]
    distant_pair = [sum(free_bits[31:39]), sum(free_bits[31:43])]
    singleton = sum(free_bits[43:48])
    searched_tiles = []
    original_search = operator._search_tiles
    monkeypatch.setattr(
        operator,
        "_search_tiles",
        lambda tiles, *args: searched_tiles.append(tiles)
        or original_search(tiles, *args),
    )

    fingerprints = create_df(
        spark, "fingerprint long", zip([*cluster, *outliers, *distant_pair, singleton])
    )
    labels = dict(
        collect_rows(
            operator.label_fingerprints(checkpoint(fingerprints), 4, tile_rows=16)
        )
    )
    components = {
        frozenset(member for member in labels if labels[member] == label)
        for label in set(labels.values())
    }
    assert components == {frozenset(cluster + outliers), frozenset(distant_pair)}
    assert sum(tiles.count() for tiles in searched_tiles) < 12 * len(cluster)


def test_drop_near_duplicates_preserves_one_row_per_component(spark):
    docs = documents(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, "A  B"),
            (3, None),
            (4, ""),
            (5, "c"),
            (None, "d"),
        ],
    )
    assert_rows_equal(
        drop_near_duplicates(docs), docs.filter("doc_id IN (1, 3, 5)").distinct()
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()

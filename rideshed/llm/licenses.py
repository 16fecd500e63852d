"""Detect licence texts and notices using patience diff alignment.

Words that occur exactly once in both the template and a span of text are anchors. The longest chain of
anchors that is in order on both sides is kept, and the gaps between them are aligned recursively. A
template's coverage is the fraction of its words that are aligned.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from rideshed.llm.corpus import extract_text_fields
from rideshed.llm.license_templates import Template, standard_templates

# Maximum ratio of match length to template length, to allow for names, addresses and comment markers.
MAX_SPAN_RATIO = 1.5
# Longer templates yield many candidate spans, so merge spans that end within this fraction of the template length.
LONG_TEMPLATE, JOINED_SHARE = 128, 1 / 16
# Lowercase ASCII letters and replace every non-alphanumeric byte with a space.
NORMALIZATION_TABLE = bytes(
    byte if bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()
UNMATCHED_RUN_PATTERN = re.compile(b"\0+")
SCAN_SCHEMA = (
    "license string, coverage double, "
    "matches array<struct<license: string, coverage: double, first_word: long, n_words: long>>"
)


class Match(NamedTuple):
    license: str
    coverage: float
    first_word: int
    n_words: int


class _MatchCandidate(NamedTuple):
    """A candidate template match within a span. Until it is aligned, its rank and position are best-case bounds."""

    rank: int
    first_word: int
    is_aligned: bool
    license: str
    n_words: int
    matcher: int
    start: int
    stop: int


def plain_words(text: str) -> list[bytes]:
    """Split text into lowercase ASCII alphanumeric tokens, ignoring punctuation and line breaks."""
    return text.encode().translate(NORMALIZATION_TABLE).split()


def longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence increasing in the second value, by patience sorting. Expects sorted pairs."""
    pile_tops: list[int] = []
    chains: list[tuple] = [()]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    chain, subsequence = chains[-1], []
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def align(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Return the sorted (text position, template position) pairs of the aligned words.

    If no shared word is unique, the first occurrences of the rarest one are used as the anchor.
    """
    aligned = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, template_gap = gaps.pop()
        text_index, template_index = _index_word_positions(
            text, text_gap
        ), _index_word_positions(template, template_gap)
        shared = [
            (positions, template_index[word])
            for word, positions in text_index.items()
            if word in template_index
        ]
        if not shared:
            continue
        unique = [
            positions
            for positions in shared
            if len(positions[0]) == len(positions[1]) == 1
        ]
        rarest = unique or [
            min(shared, key=lambda positions: len(positions[0]) + len(positions[1]))
        ]
        anchors = longest_increasing_subsequence(
            [(in_text[0], in_template[0]) for in_text, in_template in rarest]
        )
        aligned += anchors
        boundaries = [
            (text_gap.start - 1, template_gap.start - 1),
            *anchors,
            (text_gap.stop, template_gap.stop),
        ]
        gaps += [
            (range(low[0] + 1, high[0]), range(low[1] + 1, high[1]))
            for low, high in pairwise(boundaries)
        ]
    return sorted(aligned)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add the template ``matches`` found anywhere in ``text``, and the best match's ``license`` and ``coverage``.

    Overlapping matches are resolved by the highest count of aligned minus missing words, then by earliest position,
    then by licence name. Only the best remaining match per template is reported. If nothing matches, including for
    null and empty texts, ``license`` is null and ``coverage`` is 0. Rows are scanned independently and in full,
    with no shuffle. Existing output columns are overwritten.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    templates = standard_templates() if templates is None else templates
    matchers = [_Matcher(template, min_coverage) for template in templates]
    vocabulary = frozenset(word for matcher in matchers for word in matcher.words)

    def scan_texts(texts: Iterator[str]) -> Iterator[tuple]:
        for words in map(plain_words, texts):
            doc_vocab = vocabulary.intersection(words)
            matches = _select_disjoint_matches(
                words,
                [matcher for matcher in matchers if matcher.could_match(doc_vocab)],
            )
            yield (*matches[0][:2], matches) if matches else (None, 0.0, [])

    return docs.withColumns(extract_text_fields("text", SCAN_SCHEMA, scan_texts))


class _Matcher:
    """Matcher for one template. Word counts give an upper bound on coverage, so nearly all texts skip alignment."""

    def __init__(self, template: Template, min_coverage: float):
        self.license = template.license
        self.words = plain_words(template.text)
        self.key_words, self.counts = frozenset(
            plain_words(template.key_words)
        ), Counter(self.words)
        self.needed = max(math.ceil(round(min_coverage * len(self.words), 9)), 1)

    def could_match(self, doc_vocab: frozenset[bytes]) -> bool:
        return (
            self.key_words <= doc_vocab
            and sum(self.counts.get(word, 0) for word in doc_vocab) >= self.needed
        )

    def bound(self, span_words: list[bytes]) -> int:
        return (Counter(span_words) & self.counts).total()

    def aligned(self, words: list[bytes], start: int, stop: int) -> list[int]:
        """Return the aligned word positions within a span, or an empty list if they do not qualify as a match."""
        positions = [start + pos for pos, _ in align(words[start:stop], self.words)]
        if len(positions) < self.needed or not self.key_words <= {
            words[pos] for pos in positions
        }:
            return []
        # Shift each word as far right as possible, so the match cannot start in an earlier notice with the same prefix.
        for i in reversed(range(len(positions) - 1)):
            positions[i] = max(
                pos
                for pos in range(positions[i], positions[i + 1])
                if words[pos] == words[positions[i]]
            )
        return positions

    def stretches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (upper bound, start, stop) for each span to align. Every possible match lies within one of them."""
        if len(self.words) <= LONG_TEMPLATE:
            yield from self._windows(words)
            return
        bucket_size = int(JOINED_SHARE * len(self.words))
        for _, windows in groupby(
            self._windows(words), key=lambda window: window[2] // bucket_size
        ):
            _, starts, stops = zip(*windows)
            yield self.bound(words[starts[0] : stops[-1]]), starts[0], stops[-1]

    def _windows(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (overlap count, start, stop) for each sliding window with enough template words, in any order."""
        positions = [pos for pos, word in enumerate(words) if word in self.counts]
        window_counts, overlap, left = Counter(), 0, 0
        for pos in positions:
            window_counts[words[pos]] += 1
            overlap += window_counts[words[pos]] <= self.counts[words[pos]]
            while pos - positions[left] >= int(MAX_SPAN_RATIO * len(self.words)):
                evicted_word = words[positions[left]]
                overlap -= window_counts[evicted_word] <= self.counts[evicted_word]
                window_counts[evicted_word] -= 1
                left += 1
            if overlap >= self.needed:
                yield overlap, positions[left], pos + 1


def _index_word_positions(words: Sequence, positions: range) -> dict[object, list[int]]:
    positions_by_word: dict[object, list[int]] = {}
    for position in positions:
        positions_by_word.setdefault(words[position], []).append(position)
    return positions_by_word


def _select_disjoint_matches(
    words: list[bytes], matchers: list[_Matcher]
) -> list[Match]:
    """Greedily select non-overlapping matches by rank and return the best one per template.

    A candidate that overlaps an accepted match is retried on the unmatched parts of its span.
    """

    def make_candidate(
        index: int, bound: int, start: int, stop: int
    ) -> _MatchCandidate:
        matcher = matchers[index]
        return _MatchCandidate(
            len(matcher.words) - 2 * bound,
            start,
            False,
            matcher.license,
            stop - start,
            index,
            start,
            stop,
        )

    queue = [
        make_candidate(i, *span)
        for i, matcher in enumerate(matchers)
        for span in matcher.stretches(words)
    ]
    heapify(queue)
    matched_mask = bytearray(len(words))
    seen_spans = set()
    matches_by_template = {}
    while queue:
        candidate = heappop(queue)
        matcher, first, end = (
            matchers[candidate.matcher],
            candidate.first_word,
            candidate.first_word + candidate.n_words,
        )
        if 1 in matched_mask[first:end]:
            for start, stop in [
                run.span()
                for run in UNMATCHED_RUN_PATTERN.finditer(
                    matched_mask, candidate.start, candidate.stop
                )
            ]:
                if (
                    stop - start >= matcher.needed
                    and (candidate.matcher, start, stop) not in seen_spans
                ):
                    seen_spans.add((candidate.matcher, start, stop))
                    heappush(
                        queue,
                        make_candidate(
                            candidate.matcher,
                            matcher.bound(words[start:stop]),
                            start,
                            stop,
                        ),
                    )
        elif candidate.is_aligned:
            matched_mask[first:end] = b"\1" * candidate.n_words
            coverage = (len(matcher.words) - candidate.rank) // 2 / len(matcher.words)
            match = Match(candidate.license, coverage, first, candidate.n_words)
            matches_by_template.setdefault(candidate.matcher, []).append(
                (candidate.rank, first, match)
            )
        elif positions := matcher.aligned(words, candidate.start, candidate.stop):
            rank = len(matcher.words) - 2 * len(positions)
            n_words = positions[-1] + 1 - positions[0]
            heappush(
                queue,
                candidate._replace(
                    rank=rank, first_word=positions[0], is_aligned=True, n_words=n_words
                ),
            )
    return [match for *_, match in sorted(map(min, matches_by_template.values()))]

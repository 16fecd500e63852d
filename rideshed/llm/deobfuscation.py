"""Restore words obfuscated by leetspeak, spacing or character repetition.

Obfuscation is modelled as a noisy channel applied to the original word. Each run of identical characters has a few
candidate decodings, each with a cost, and together they form a lattice. Viterbi decoding finds the path that
minimizes the sum of the channel cost and the character-level language model cost. All costs are in nats.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Container, Iterable, Iterator
from dataclasses import replace
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import Checkpoint, checkpoint
from rideshed.llm.corpus import iter_texts
from rideshed.llm.hashing import code_points, letter_codes

NGRAM_ORDER = 4
WORD_START = " " * (NGRAM_ORDER - 1)
LETTERS_PER_BATCH = 2_000_000
# Estimated memory per n-gram in a task's decoder, including its share of the lower-order counts.
BYTES_PER_NGRAM = 400
CACHE_SIZE = 2**16
MAX_CACHED_TOKEN_LENGTH = 40

# Candidate letters for each leetspeak character. An asterisk masks a vowel.
LEET_DIGITS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SYMBOLS = {"$": "s", "+": "t", "@": "a"}
LEET_PUNCTUATION = {"!": "il", "(": "c", "*": "aeiou", "|": "il"}
LEET = LEET_DIGITS | LEET_SYMBOLS | LEET_PUNCTUATION
FILLERS = "-._~"
SUBSTITUTION_COST = 1.0
FILLER_COST = 1.0
BREAK_COST = 2.0
SIGN_AS_BREAK_COST = 8.0
# Doubled characters are usually correct spelling; longer runs rarely are, so they cost less to collapse.
DOUBLING_COST, REPETITION_COST = 6.0, 1.0

IS_SIGN, IS_NO_PUNCTUATION, IS_FILLER = (
    np.array([chr(code) in characters for code in range(128)])
    for characters in (LEET, LEET_DIGITS | LEET_SYMBOLS, FILLERS)
)
# Matches three or more single characters separated by the same delimiter.
SINGLE_CHAR_PATTERN = rf"[\w{re.escape(''.join(LEET))}]"
SPACED_LETTERS_PATTERN = re.compile(
    rf"(?P<before>\W)(?P<run>{SINGLE_CHAR_PATTERN}(?P<gap>\W{{1,3}}?){SINGLE_CHAR_PATTERN}(?:(?P=gap){SINGLE_CHAR_PATTERN})+)(?!\w)"
)
# Matches soft hyphens and zero-width spaces, joiners and directional marks.
INVISIBLE_CHAR_PATTERN = re.compile(r"[\u00ad\u200b-\u200f\u2060\ufeff]")


def count_ngrams(docs: DataFrame) -> dict[str, int] | Checkpoint:
    """Count the character n-grams in the space-padded words of all texts.

    The counts are collected to the driver if the resulting decoder is small enough to broadcast. Otherwise they
    are returned as a checkpoint with columns ``gram`` and ``n``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for text in (text for batch in batches for text in iter_texts(batch["text"])):
            codes = letter_codes(text)
            if codes.max() >= 2**16:
                yield _count_unpacked_ngrams(text)
                continue
            buffer.append(_pack_ngrams(codes))
            n_buffered += len(buffer[-1]) + NGRAM_ORDER
            if n_buffered >= LETTERS_PER_BATCH:
                yield _count_packed_ngrams(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield _count_packed_ngrams(buffer)

    partial_counts = docs.select(F.col("text").cast("string")).mapInArrow(
        count_partition, "gram string, n long"
    )
    counts = checkpoint(partial_counts.groupBy("gram").agg(F.sum("n").alias("n")))
    if not replace(counts, size_bytes=counts.rows * BYTES_PER_NGRAM).is_small:
        return counts
    table = counts.frame.toArrow()
    return dict(zip(table["gram"].to_pylist(), table["n"].to_pylist()))


def _pack_ngrams(letters: np.ndarray) -> np.ndarray:
    """Pack the n-gram ending at each letter or word end into an integer, using 16 bits per character."""
    codes = np.concatenate([np.zeros(NGRAM_ORDER - 2, np.uint64), letters])
    ngrams = codes[NGRAM_ORDER - 1 :].copy()
    within_word = True
    for lag in range(1, NGRAM_ORDER):
        lagged_codes = codes[NGRAM_ORDER - 1 - lag : -lag] * within_word
        ngrams |= lagged_codes << 16 * lag
        within_word = lagged_codes > 0
    return ngrams


def _count_packed_ngrams(ngrams: list[np.ndarray]) -> pa.RecordBatch:
    distinct, counts = np.unique(np.concatenate(ngrams), return_counts=True)
    decoded = (
        np.maximum(distinct.astype(">u8").view(">u2"), ord(" "))
        .astype("<u4")
        .view(f"<U{NGRAM_ORDER}")
    )
    return pa.record_batch(
        {"gram": pa.array(decoded.tolist(), pa.string()), "n": counts}
    )


def _count_unpacked_ngrams(text: str) -> pa.RecordBatch:
    """Count n-grams as strings. This is the slower fallback for texts with letters that do not fit in 16 bits."""
    words = (f"{WORD_START}{word} " for word in split_alpha_words(text.lower()))
    counts = Counter(
        word[start : start + NGRAM_ORDER]
        for word in words
        for start in range(len(word) - NGRAM_ORDER + 1)
    )
    return pa.record_batch({"gram": list(counts), "n": list(counts.values())})


def find_obfuscated_spans(
    text: str, usual_doubles: Container[str]
) -> list[tuple[int, int]]:
    """Return the spans of tokens containing leetspeak next to letters, a filler, or an unusually repeated letter.

    Three repeats are always unusual; two are unusual unless the pair and its two neighbours are in ``usual_doubles``.
    Other tokens are treated as normal spelling with a single decoding. The text must begin and end with a space.
    """
    codes, is_letter = code_points(text)
    indices = codes.astype(np.intp)
    is_leet, is_non_punct, is_filler = (
        table.take(indices, mode="clip")
        for table in (IS_SIGN, IS_NO_PUNCTUATION, IS_FILLER)
    )
    equals_next = codes[1:] == codes[:-1]
    is_suspect = is_leet[1:-1] & is_letter[2:] | is_letter[:-2] & (
        is_non_punct[1:-1] | is_filler[1:-1] & (is_letter | is_leet)[2:]
    )
    is_suspect |= is_letter[1:-1] & equals_next[1:] & equals_next[:-1]
    masked = _mask_non_letters(codes, is_letter)
    doubles = np.flatnonzero(is_letter[1:-1] & equals_next[1:]).tolist()
    is_suspect[
        [
            start
            for start in doubles
            if masked[start : start + NGRAM_ORDER] not in usual_doubles
        ]
    ] = True
    spaces = np.flatnonzero(codes <= ord(" "))
    next_space_indices = np.unique(
        np.searchsorted(spaces, np.flatnonzero(is_suspect) + 1)
    )
    return list(
        zip(
            (spaces[next_space_indices - 1] + 1).tolist(),
            spaces[next_space_indices].tolist(),
        )
    )


def _mask_non_letters(codes: np.ndarray, is_letter: np.ndarray) -> str:
    return np.where(is_letter, codes, ord(" ")).tobytes().decode("utf-32-le")


def split_alpha_words(text: str) -> list[str]:
    return _mask_non_letters(*code_points(text)).split()


def normalized(text: str) -> str:
    """Normalize, lowercase and space-pad the text, merging runs of three or more single characters into one token."""
    if not text.isascii():
        text = INVISIBLE_CHAR_PATTERN.sub("", unicodedata.normalize("NFKC", text))
    return SPACED_LETTERS_PATTERN.sub(_join_spaced_letters, f" {text.lower()} ")


def deobfuscate_words(
    text: str, usual_doubles: Container[str], decode: Callable[[str], str]
) -> list[str]:
    """Apply ``decode`` to each obfuscated token and split the resulting text into words."""
    text, parts, prev_end = normalized(text), [], 0
    for start, end in find_obfuscated_spans(text, usual_doubles):
        parts += text[prev_end:start], decode(text[start:end])
        prev_end = end
    return split_alpha_words("".join(parts) + text[prev_end:])


def _join_spaced_letters(spaced: re.Match) -> str:
    return spaced["before"] + "~".join(spaced["run"][:: len(spaced["gap"]) + 1])


def get_decoding_candidates(character: str, length: int) -> list[tuple[str, float]]:
    """Return (candidate, channel cost) pairs for a run of one character. A space marks a word boundary."""
    collapse_cost = DOUBLING_COST if length == 2 else REPETITION_COST
    if character.isalpha():
        return [
            (character * n, collapse_cost * (n < length))
            for n in range(1, min(length, 3) + 1)
        ]
    letters = LEET.get(character, "")
    candidates = [("", FILLER_COST + SIGN_AS_BREAK_COST * bool(letters))]
    is_punctuation = length > 2 or not letters or character in LEET_PUNCTUATION
    candidates.append((" ", BREAK_COST if is_punctuation else SIGN_AS_BREAK_COST))
    for n in range(1, min(length, 2) + 1):
        candidates += [
            (letter * n, n * SUBSTITUTION_COST + collapse_cost * (n < length))
            for letter in letters
        ]
    return candidates


class Decoder:
    """Viterbi decoder over an n-gram model with Witten-Bell smoothing. Create one per task, as it caches results.

    Instead of the full ``ngrams``, it accepts a ``model_subset`` taken from a larger model: n-grams of any order,
    each with its count and the total and distinct counts of the characters that follow it.
    """

    def __init__(
        self,
        ngrams: dict[str, int],
        model_subset: Iterable[tuple[str, int, int, int]] = (),
    ):
        self._counts = Counter()
        self._totals = Counter()
        self._followers = Counter()
        for gram, n in ngrams.items():
            for offset in range(NGRAM_ORDER):
                self._counts[gram[offset:]] += n
        for gram, n in self._counts.items():
            self._totals[gram[:-1]] += n
            self._followers[gram[:-1]] += 1
        for gram, *stats in model_subset:
            self._counts[gram], self._totals[gram], self._followers[gram] = stats
        doubles = (
            (gram, n)
            for gram, n in self._counts.items()
            if len(gram) == NGRAM_ORDER and gram[1] == gram[2]
        )
        self.usual_doubles = {
            gram
            for gram, n in doubles
            if n * math.exp(DOUBLING_COST) >= self._counts[gram[0] + gram[2:]]
        }
        self._advance = lru_cache(CACHE_SIZE)(self.advance)
        self._decode = lru_cache(CACHE_SIZE)(self.decode)

    def probability(self, context: str, character: str) -> float:
        backoff_prob = (
            self.probability(context[1:], character)
            if context
            else 1 / (self._followers[""] + 2)
        )
        n_distinct = self._followers[context] or 1
        return (self._counts[context + character] + n_distinct * backoff_prob) / (
            self._totals[context] + n_distinct
        )

    def advance(self, context: str, candidate: str) -> tuple[str, float]:
        """Return the next context and the language model cost of appending ``candidate``."""
        cost = 0.0
        for character in candidate:
            if character != " " or context != WORD_START:
                cost -= math.log(self.probability(context, character))
            context = WORD_START if character == " " else context[1:] + character
        return context, cost

    def decode(self, token: str) -> str:
        """Return the most probable decoding of ``token``, using language model contexts as Viterbi states."""
        lattice = (
            get_decoding_candidates(character, len(list(run)))
            for character, run in groupby(token)
        )
        paths: dict[str, tuple[float, tuple]] = {WORD_START: (0.0, ())}
        for candidates in lattice:
            next_paths: dict[str, tuple[float, tuple]] = {}
            for context, (cost, path) in paths.items():
                for candidate, channel_cost in candidates:
                    state, model_cost = self._advance(context, candidate)
                    total_cost = cost + channel_cost + model_cost
                    if state not in next_paths or total_cost < next_paths[state][0]:
                        next_paths[state] = total_cost, (candidate, path)
            paths = next_paths
        _, path = paths[
            min(
                paths,
                key=lambda context: paths[context][0] + self._advance(context, " ")[1],
            )
        ]
        parts = []
        while path:
            candidate, path = path
            parts.append(candidate)
        return " ".join("".join(reversed(parts)).split())

    def restore(self, text: str) -> list[str]:
        """Return the text's deobfuscated, lowercase words. Runs of three or more single characters decode together."""
        return deobfuscate_words(text, self.usual_doubles, self._decode_token)

    def _decode_token(self, token: str) -> str:
        return (
            self._decode(token)
            if len(token) <= MAX_CACHED_TOKEN_LENGTH
            else self.decode(token)
        )

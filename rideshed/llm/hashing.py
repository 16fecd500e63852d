"""NumPy helpers for hashing words, letters and sliding windows within a task."""

from __future__ import annotations

import numpy as np

# Odd multipliers with good bit mixing: 2^64 divided by the golden ratio, and the first SplitMix64 constant.
GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Lookup table indexed by code point. Unicode has no letters beyond its first four planes.
IS_LETTER = np.strings.isalpha(np.arange(4 * 2**16, dtype="<u4").view("<U1"))


def code_points(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's code points and a boolean mask marking the letters."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return codes, IS_LETTER.take(codes, mode="clip")


def letter_codes(text: str) -> np.ndarray:
    """Return the code points of the text's lowercased letters, with a single 0 before, between and after words."""
    codes, is_letter = code_points(f" {text.lower()} ")
    keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    return (codes * is_letter)[keep_mask].astype(np.uint64)


def window_hashes(
    items: np.ndarray, length: int, multiplier: np.uint64 = GOLDEN_RATIO_MULTIPLIER
) -> np.ndarray:
    """Hash each sliding window of ``length`` items by combining the hashes of its halves, which may overlap."""
    if length == 1:
        return items
    half_length = (length + 1) // 2
    half_hashes = window_hashes(items, half_length, multiplier)
    left_hashes = half_hashes[: half_length - length] * multiplier
    return (left_hashes ^ (left_hashes >> 29)) * multiplier + half_hashes[
        length - half_length :
    ]


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows in sorted input."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start

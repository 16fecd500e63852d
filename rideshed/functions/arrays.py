"""Joins and windows on NumPy arrays, for the work inside a task."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks get this code with their function, so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_first_indices(known: pa.Array, values: pa.Array) -> np.ndarray:
    """The first position of each value in ``known``, or -1."""
    return pc.index_in(values, known).fill_null(-1).to_numpy().astype(np.int64)


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before."""
    differs = np.full(len(columns[0]), True)
    differs[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """Each value once, in order."""
    values = np.sort(values)
    return values[flag_run_starts(values)]


def expand_ranges(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unroll ranges from ``first`` up to ``end``: the number of the range, and the value, for each value in each."""
    sizes = np.maximum(end - first, 0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + (first + sizes - np.cumsum(sizes))[owner]


def exclusive_running_min(
    groups: np.ndarray, values: np.ndarray, bound: int
) -> np.ndarray:
    """The least earlier value of each row's group, or at least ``bound`` for a group's first row.

    ``groups`` never falls, and the values lie from 0 up to ``bound``.
    """
    offsets = groups * bound
    least = np.full(len(values), bound)
    least[1:] = np.minimum.accumulate(values - offsets)[:-1] + offsets[1:]
    return least


class RangeLookup:
    """The ``usable`` rows of a table, found by a key and a range of values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, usable: np.ndarray):
        rows = np.flatnonzero(usable)
        self._least = values.min(initial=0)
        self._width = values.max(initial=0) - self._least + 1
        packed = keys[rows] * self._width + values[rows] - self._least
        order = np.argsort(packed)
        self._rows = rows[order]
        self._packed = packed[order]

    def between(
        self, keys: np.ndarray, low: np.ndarray | int, high: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Every match as a position in ``keys`` and a row. Both bounds are included."""
        bounds = (
            keys * self._width + np.clip(value - self._least, 0, self._width)
            for value in (low, high + 1)
        )
        owner, match = expand_ranges(
            *(np.searchsorted(self._packed, bound) for bound in bounds)
        )
        return owner, self._rows[match]

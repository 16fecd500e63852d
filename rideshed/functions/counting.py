"""Approximate distinct counts of ids.

Each id is hashed to one *coupon*: a (bucket, level) pair, where each level is half as likely as the previous one.
Any number of ids maps to only a few thousand distinct coupons, and the coupon count estimates the
cardinality with a relative error of about 0.7 / sqrt(buckets). This is the ICON estimator of Lang,
"Back to the Future: an Even More Nearly Optimal Cardinality Estimation Algorithm" (2017).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = 32


def coupon(name: str, buckets: int) -> Column:
    """Hash each id in the named column to its coupon."""
    bits = f"(xxhash64({name}, 'level') | {2 ** (LEVELS - 1)}L)"
    return F.expr(
        f"bit_count(({bits} & -{bits}) - 1) * {buckets}L + pmod(xxhash64({name}, 'bucket'), {buckets})"
    )


def count_estimates(buckets: int) -> list[tuple[int, int]]:
    """Build a lookup table from each possible distinct coupon count to its estimated cardinality."""
    n_ids = np.concatenate([[0], np.geomspace(1, buckets * 2.0**LEVELS, 4000)])
    probabilities = 0.5 ** np.minimum(np.arange(1, LEVELS + 1), LEVELS - 1) / buckets
    expected_coupons = -buckets * np.expm1(
        np.outer(n_ids, np.log1p(-probabilities))
    ).sum(axis=1)
    estimates = np.interp(np.arange(buckets * LEVELS + 1), expected_coupons, n_ids)
    return list(enumerate(np.rint(estimates).astype(np.int64).tolist()))

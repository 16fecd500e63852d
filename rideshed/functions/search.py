"""Binary search over a sorted array literal embedded in the query plan."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as a single JSON string regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_less_than(
    sorted_values: Sequence, value: Column, element_type: str
) -> Column:
    """Count the elements of ``sorted_values`` (ascending) that are less than ``value``, using binary search."""
    values = literal_array(sorted_values, element_type)
    strides = literal_array(
        [2**bit for bit in reversed(range(len(sorted_values).bit_length()))], "int"
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(values, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)

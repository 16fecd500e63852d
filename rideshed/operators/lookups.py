"""Skew-tolerant joins against lookup tables that have few rows per join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import Checkpoint, checkpoint, will_be_broadcast

ROWS_PER_SALT = 1_000_000
# Hot keys are detected from a sample. Sampling affects only the partitioning, never the join result.
SAMPLED_PER_SALT = 1000
MOST_HOT_KEYS = 10_000


def join_lookup(
    df: DataFrame, lookup: DataFrame | Checkpoint, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join without letting a hot key in ``df`` overload one task.

    A lookup that is known or measured to be small is broadcast. Otherwise each hot key is salted
    in proportion to its row count, and only the lookup rows for those keys are replicated.
    Adaptive query execution cannot be relied on for this: it skips skew handling if an aggregation
    on the same keys comes before or after the join.
    """
    if not isinstance(lookup, Checkpoint):
        if will_be_broadcast(lookup):
            return df.join(lookup, keys, how)
        lookup = checkpoint(lookup)
    if lookup.is_small:
        return df.join(lookup.for_join(), keys, how)

    # A key that is not among the hottest has under 1/MOST_HOT_KEYS of the rows, and is joined unsalted.
    fraction = min(SAMPLED_PER_SALT / ROWS_PER_SALT, 1.0)
    counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("count"))
    )
    counts = counts.filter(f"count > {ROWS_PER_SALT}")
    hot_keys = counts.orderBy(F.desc("count")).limit(MOST_HOT_KEYS)
    salt_counts = F.broadcast(
        checkpoint(
            hot_keys.selectExpr(*keys, f"ceil(count / {ROWS_PER_SALT}) AS _salts")
        ).frame
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt_expr = f"if({has_null_key}, spark_partition_id(), spark_partition_id() % coalesce(_salts, 1)) AS _salt"
    salted_df = df.join(salt_counts, keys, "left").selectExpr(*df.columns, salt_expr)
    all_salts_expr = "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    replicated_lookup = lookup.frame.join(salt_counts, keys, "left").selectExpr(
        *lookup.frame.columns, all_salts_expr
    )
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def flag_matching_keys(
    df: DataFrame, key: str, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's ``key`` appears in the single-column ``keys_df``."""
    lookup = keys_df.toDF(key).distinct().withColumn(flag_col, F.lit(True))
    return join_lookup(df, lookup, [key], "left").select(
        *df.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )

"""Dwelling count aggregations. Meshblock rows are not deduplicated, and null counts are treated as 0."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.functions.numbers import total


def meshblock_dwellings(meshblocks: DataFrame) -> DataFrame:
    """Return the total ``dwellings`` per ``meshblock_id``."""
    valid_df = meshblocks.filter("mb_code16 IS NOT NULL")
    return valid_df.groupBy(F.col("mb_code16").alias("meshblock_id")).agg(
        total("dwelling").alias("dwellings")
    )


def with_dwellings(df: DataFrame, meshblocks: DataFrame) -> DataFrame:
    """Add the ``dwellings`` of each row's meshblock, defaulting to 0 for unmatched rows."""
    joined_df = df.join(meshblock_dwellings(meshblocks), "meshblock_id", "left")
    return joined_df.withColumn("dwellings", F.expr("coalesce(dwellings, 0)"))


def homes(meshblocks: DataFrame) -> DataFrame:
    """Return ``dwellings`` and ``n_rows`` per ``meshblock_id`` and ``district``. Either key may be null."""
    return meshblocks.groupBy(F.col("mb_code16").alias("meshblock_id"), "district").agg(
        total("dwelling").alias("dwellings"), F.count("*").alias("n_rows")
    )


def district_homes(meshblocks: DataFrame) -> DataFrame:
    """Return the ``homes`` aggregates for rows with a non-null district."""
    return homes(meshblocks.filter("district IS NOT NULL"))


def district_totals(meshblocks: DataFrame) -> DataFrame:
    """Return ``total_dwelling`` per district."""
    return (
        meshblocks.filter("district IS NOT NULL")
        .groupBy("district")
        .agg(total("dwelling").alias("total_dwelling"))
    )


def region_total(meshblocks: DataFrame) -> DataFrame:
    """Return one row with ``total_dwelling`` across all districts, excluding meshblocks with a null district."""
    return meshblocks.filter("district IS NOT NULL").agg(
        total("dwelling").alias("total_dwelling")
    )

"""Compute the share of dwellings with access to each centre type, per district and for the region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideshed.functions.numbers import safe_divide
from rideshed.operators.dwellings import district_totals, homes, region_total
from rideshed.operators.lookups import join_lookup
from rideshed.settings import CENTRE_TYPES, REGION_NAME, CentreGroup
from rideshed.sources.schemas import ACCESS_SUMMARY

SUMMARY_KEYS = ("label", "centre_type", "waiting_minutes")
SUMMARY_ORDER = ("is_region", "district", *SUMMARY_KEYS)


def matches_group(group: CentreGroup) -> Column:
    """Return a predicate for rows of the centres table that belong to the group. Matching is case-sensitive."""
    predicate = F.col("centrename").isNotNull()
    if group.pattern is not None:
        predicate &= F.col("centretype").isNotNull() & F.col("centretype").rlike(
            group.pattern
        )
    if group.centres:
        predicate &= F.col("centrename").isin(*group.centres)
    return predicate


def get_group_members(centres: DataFrame, groups: Sequence[CentreGroup]) -> DataFrame:
    """Return one row per ``centre_name`` and group (``centre_type``) that it belongs to."""
    group_names = F.array(
        *(F.when(matches_group(group), group.name) for group in groups)
    ).cast("array<string>")
    members = centres.select(
        F.col("centrename").alias("centre_name"),
        F.explode(group_names).alias("centre_type"),
    )
    return members.dropna().distinct()


def compute_group_access(
    service_areas: DataFrame, centres: DataFrame, groups: Sequence[CentreGroup]
) -> DataFrame:
    """Return the meshblocks that reach at least one centre in a group, per window label and waiting allowance.

    Labels do not include the date, so identical windows on different days are merged.
    """
    reachable = service_areas.select(
        "meshblock_id", "centre_name", "label", "waiting_minutes"
    ).distinct()
    with_groups = join_lookup(
        reachable, get_group_members(centres, groups), ["centre_name"]
    )
    return with_groups.select("meshblock_id", *SUMMARY_KEYS).distinct()


def sum_dwellings_with_access(
    access: DataFrame, meshblocks: DataFrame, region_name: str = REGION_NAME
) -> DataFrame:
    """Sum dwellings for ``compute_group_access`` output by district, and over all meshblocks in ``is_region`` rows."""
    return (
        access.join(homes(meshblocks), "meshblock_id")
        .groupingSets(
            [["district", *SUMMARY_KEYS], list(SUMMARY_KEYS)], "district", *SUMMARY_KEYS
        )
        .agg(
            F.sum("dwellings").alias("dwelling_with_access"),
            (F.grouping("district") == 1).alias("is_region"),
        )
        .withColumn(
            "district",
            F.when(F.col("is_region"), region_name).otherwise(F.col("district")),
        )
        .filter("district IS NOT NULL")
    )


def access_summary(
    service_areas: DataFrame,
    centres: DataFrame,
    meshblocks: DataFrame,
    centre_types: Sequence[CentreGroup] = CENTRE_TYPES,
    region_name: str = REGION_NAME,
) -> DataFrame:
    """Compute dwellings with access, total dwellings and their ratio by area, window, centre type and waiting time.

    A meshblock has access if at least one departure to one centre qualifies. A district without access
    has no row but counts toward the region's total. A meshblock without a district counts toward the
    region's access but not its total. ``access_percentage`` is a fraction, not multiplied by 100.
    """
    districts = district_totals(meshblocks).withColumn("is_region", F.lit(False))
    region = region_total(meshblocks).withColumns(
        {"district": F.lit(region_name), "is_region": F.lit(True)}
    )
    return (
        sum_dwellings_with_access(
            compute_group_access(service_areas, centres, centre_types),
            meshblocks,
            region_name,
        )
        .join(districts.unionByName(region), ["is_region", "district"])
        .withColumn(
            "access_percentage", safe_divide("dwelling_with_access", "total_dwelling")
        )
        .select(*ACCESS_SUMMARY.names)
    )

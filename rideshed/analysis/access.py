"""Filtered view of an origin-destination (OD) matrix, used by the reports in this package."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.operators.od_lines import filter_lines_on_grid, filter_listed_centres
from rideshed.operators.service_area import PAIR_KEY, within_budget
from rideshed.settings import MORNING_PEAK, THRESHOLD_MINUTES, Period
from rideshed.sources.tables import StudyData


@dataclass(frozen=True)
class Access:
    """OD lines that depart at one of the period's slots and reach a listed centre within the threshold.

    A *cell* is the fastest line for a given meshblock, centre and slot. Each property aggregates
    directly from the lines to its own grain, which keeps shuffles small for most reports.
    """

    lines: DataFrame
    period: Period
    threshold_minutes: float

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        centres: DataFrame,
        period: Period = MORNING_PEAK,
        threshold_minutes: float = THRESHOLD_MINUTES,
    ) -> Access:
        """Build an ``Access`` from raw solver lines or a typed OD matrix."""
        within_threshold = filter_lines_on_grid(lines, period).filter(
            within_budget(threshold_minutes)
        )
        return cls(
            filter_listed_centres(within_threshold, centres), period, threshold_minutes
        )

    @classmethod
    def delivered(cls, data: StudyData, period: Period = MORNING_PEAK) -> Access:
        """Build an ``Access`` from the solver lines in a data folder."""
        return cls.of(data.od_lines, data.centres, period)

    def fastest(self, *keys: str) -> DataFrame:
        """Return the minimum ``total_minutes`` grouped by ``keys``."""
        return self.lines.groupBy(*keys).agg(
            F.min("total_minutes").alias("total_minutes")
        )

    @property
    def cells(self) -> DataFrame:
        return self.fastest(*PAIR_KEY, "slot")

    @property
    def catchments(self) -> DataFrame:
        """Distinct (meshblock, centre) pairs that are connected in at least one slot."""
        return self.lines.select(*PAIR_KEY).distinct()

    @property
    def served_slots(self) -> DataFrame:
        """Distinct (meshblock, slot) pairs with at least one reachable centre."""
        return self.lines.select("meshblock_id", "slot").distinct()

    @property
    def served_meshblocks(self) -> DataFrame:
        return self.lines.select("meshblock_id").distinct()

    @property
    def departure_counts(self) -> DataFrame:
        """Number of distinct served slots per meshblock, as ``n_departures``."""
        slot_bitmaps = self.lines.groupBy("meshblock_id", F.expr("slot DIV 64")).agg(
            F.expr("bit_or(shiftleft(1L, slot % 64)) AS bits")
        )
        return slot_bitmaps.groupBy("meshblock_id").agg(
            F.expr("sum(bit_count(bits)) AS n_departures")
        )

    @property
    def pair_times(self) -> DataFrame:
        """``min_time``, ``mean_time`` and cell count ``n`` per (meshblock, centre) pair."""
        return self.cells.groupBy(*PAIR_KEY).agg(
            F.min("total_minutes").alias("min_time"),
            F.avg("total_minutes").alias("mean_time"),
            F.count("*").alias("n"),
        )

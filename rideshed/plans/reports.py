"""Report and model training jobs on a travel time matrix, with a configurable period and threshold."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.analysis import centres, districts, meshblocks, spatial
from rideshed.analysis.access import Access
from rideshed.learning.location_models import (
    AccessModel,
    LocationModel,
    TravelTimeModel,
)
from rideshed.learning.profiles import cluster_access_profiles
from rideshed.settings import MORNING_PEAK, THRESHOLD_MINUTES, Period
from rideshed.sources.csv_files import write_report
from rideshed.sources.tables import StudyData


@dataclass(frozen=True)
class Study:
    """Inputs, settings and output folder for a report. Falls back to the input OD lines if ``matrix`` is unset."""

    data: StudyData
    output_folder: str
    period: Period = MORNING_PEAK
    threshold_minutes: float = THRESHOLD_MINUTES
    matrix: DataFrame | None = None

    @property
    def access(self) -> Access:
        lines = self.data.od_lines if self.matrix is None else self.matrix
        return Access.of(lines, self.data.centres, self.period, self.threshold_minutes)


def write_scorecard(study: Study) -> DataFrame:
    """Write the district rankings as CSV to ``district_scorecard`` and return them."""
    scorecard = districts.district_scorecard(
        study.access, study.data.centres, study.data.meshblocks
    )
    sort_columns = [F.asc_nulls_last("district_rank"), "district"]
    return write_report(
        scorecard, study.output_folder, "district_scorecard", sort_columns
    )


def _train(model_cls: type[LocationModel], study: Study) -> DataFrame:
    if study.matrix is not None:
        raise ValueError(
            "models learn from the delivered lines, since a matrix does not name its origins"
        )
    model_folder = f"{study.output_folder}/model"
    data = study.data
    return model_cls(
        model_folder, data.destinations, study.period, study.threshold_minutes
    ).train(data.od_lines, data.origins)


def _with_tables(
    report_func: Callable[..., DataFrame], *table_names: str
) -> Callable[[Study], DataFrame]:
    return lambda study: report_func(
        study.access, *(getattr(study.data, name) for name in table_names)
    )


REPORTS: dict[str, Callable[[Study], DataFrame]] = {
    "nearest_centres": _with_tables(meshblocks.nearest_centres),
    "travel_time_percentiles": _with_tables(meshblocks.travel_time_percentiles),
    "access_gaps": _with_tables(meshblocks.access_gaps),
    "matrix_consistency_audit": _with_tables(meshblocks.inconsistent_times),
    "gravity_access": _with_tables(meshblocks.gravity_access, "meshblocks"),
    "access_grid": _with_tables(spatial.access_grid, "origins", "meshblocks"),
    "unserved_meshblocks": _with_tables(
        spatial.unserved_meshblocks, "meshblocks", "origins", "destinations", "centres"
    ),
    "unserved_clusters": _with_tables(
        spatial.unserved_clusters, "origins", "meshblocks"
    ),
    "access_by_minute": _with_tables(districts.access_by_minute, "meshblocks"),
    "access_curve": _with_tables(districts.access_curve, "meshblocks"),
    "access_reliability": _with_tables(districts.access_reliability, "meshblocks"),
    "rolling_window_access": _with_tables(
        districts.rolling_window_access, "meshblocks"
    ),
    "centre_choice": _with_tables(districts.centre_choice, "meshblocks"),
    "access_inequality": _with_tables(districts.access_inequality, "meshblocks"),
    "district_centre_times": _with_tables(
        districts.district_centre_times, "meshblocks"
    ),
    "sampled_access_share": _with_tables(districts.sampled_access_share, "meshblocks"),
    "district_scorecard": write_scorecard,
    "centre_catchments": _with_tables(
        centres.centre_catchments, "centres", "meshblocks"
    ),
    "catchment_overlap": _with_tables(centres.catchment_overlap, "meshblocks"),
    "gateway_stops": _with_tables(centres.gateway_stops),
    "greedy_centre_cover": _with_tables(centres.greedy_centre_cover, "meshblocks"),
    "cluster_access_profiles": lambda study: cluster_access_profiles(
        study.access, study.output_folder
    ),
    "learn_access": lambda study: _train(AccessModel, study),
    "learn_travel_time": lambda study: _train(TravelTimeModel, study),
}

"""Accessibility study parameters and their defaults."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta


def _as_datetime(value: datetime | str) -> datetime:
    if isinstance(value, datetime):
        return value
    datetime_format = "%Y-%m-%d %H:%M:%S" if value.count(":") == 2 else "%Y-%m-%d %H:%M"
    return datetime.strptime(value, datetime_format)


@dataclass(frozen=True, init=False)
class Period:
    """Evenly spaced local times from ``start`` to ``end``, inclusive.

    Routing uses whole seconds since midnight at the start of ``day``. A *slot* is the
    zero-based index of a time within the period.
    """

    start: datetime
    end: datetime
    step_s: int

    def __init__(
        self, start: datetime | str, end: datetime | str | None = None, step_s: int = 60
    ):
        start_time = _as_datetime(start)
        end_time = _as_datetime(end or start)
        if start_time.tzinfo or end_time.tzinfo or start_time.microsecond:
            raise ValueError(
                "a period is given in whole seconds of local time, without a zone"
            )
        if end_time < start_time:
            raise ValueError(
                f"the period ends ({end_time}) before it starts ({start_time})"
            )
        if step_s < 1:
            raise ValueError("the step of a period is at least one second")
        object.__setattr__(self, "start", start_time)
        object.__setattr__(self, "end", end_time)
        object.__setattr__(self, "step_s", step_s)

    @property
    def day(self) -> date:
        return self.start.date()

    @property
    def n_slots(self) -> int:
        return (self.end - self.start) // timedelta(seconds=self.step_s) + 1

    @property
    def first_s(self) -> int:
        return (self.start - datetime.combine(self.day, time())).seconds

    @property
    def last_s(self) -> int:
        return self.first_s + (self.n_slots - 1) * self.step_s


@dataclass(frozen=True)
class TravelMode:
    """A named cost model that defines the walking speed and whether transit is allowed."""

    name: str
    walk_mps: float
    rides: bool = True

    def __post_init__(self):
        if not 0 < self.walk_mps < math.inf:
            raise ValueError("the walking speed must be a positive number")


TRAVEL_MODES = {
    mode.name: mode
    for mode in (
        TravelMode("transit", 1.25),
        TravelMode("slow_transit", 0.75),
        TravelMode("walk", 1.25, rides=False),
    )
}


def travel_mode(name: str) -> TravelMode:
    """Look up a travel mode by name."""
    if name not in TRAVEL_MODES:
        raise ValueError(
            f"unknown travel mode {name!r}; choose from {', '.join(TRAVEL_MODES)}"
        )
    return TRAVEL_MODES[name]


@dataclass(frozen=True)
class Routing:
    """Routing parameters: travel time cutoff, snapping tolerance and travel mode."""

    cutoff_minutes: float = 30.0
    tolerance_m: float = 500.0
    mode: TravelMode = TRAVEL_MODES["transit"]

    def __post_init__(self):
        if not (
            0 <= self.cutoff_minutes < math.inf and 0 <= self.tolerance_m < math.inf
        ):
            raise ValueError(
                "the cutoff and the search tolerance must be finite and not negative"
            )
        object.__setattr__(self, "cutoff_minutes", float(self.cutoff_minutes))
        object.__setattr__(self, "tolerance_m", float(self.tolerance_m))

    @property
    def cutoff_s(self) -> int:
        return math.floor(round(self.cutoff_minutes * 60, 6))


@dataclass(frozen=True)
class CentreGroup:
    """A named group of centres for reporting.

    A centre is included if the regular expression ``pattern`` is found in one of its types and its
    name is in ``centres``. An omitted filter matches every centre.
    """

    name: str
    pattern: str | None = None
    centres: tuple[str, ...] = ()


# The default study: a weekday morning peak, reported for three types of centre.
MORNING_PEAK = Period("2019-11-04 07:00", "2019-11-04 09:00")
PEAK_DEPARTURE = datetime(2019, 11, 4, 8)
DEFAULT_ROUTING = Routing()
THRESHOLD_MINUTES = 30.0
WAITING_MINUTES = (0.0, 3.0)
ORIGIN_RANGE_WIDTH = 1000
RANGES_PER_BATCH = 256
REGION_NAME = "Greater Region"
CENTRE_TYPES = (
    CentreGroup("Strategic", pattern="Strategic"),
    CentreGroup("Metro", pattern="Metro"),
    CentreGroup("Any"),
)


def default_scenarios(period: Period) -> list[tuple[datetime, datetime, float]]:
    """Return scenarios for the full period and each hourly window, one per default waiting allowance."""
    hour = timedelta(hours=1)
    starts = (
        period.start + offset * hour
        for offset in range(math.ceil((period.end - period.start) / hour))
    )
    windows = {
        (period.start, period.end),
        *((start, min(start + hour, period.end)) for start in starts),
    }
    return [(*window, wait) for window in sorted(windows) for wait in WAITING_MINUTES]

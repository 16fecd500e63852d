"""Public-transport accessibility analysis on Apache Spark."""

from rideshed.analysis.access import Access
from rideshed.operators.service_area import service_area
from rideshed.operators.summary import access_summary
from rideshed.session import create_session
from rideshed.settings import CentreGroup, Period, Routing, TravelMode, travel_mode
from rideshed.sources.tables import Feed, Network, StudyData

__all__ = [
    "Access",
    "CentreGroup",
    "Feed",
    "Network",
    "Period",
    "Routing",
    "StudyData",
    "TravelMode",
    "create_session",
    "service_area",
    "travel_mode",
]

"""Schema definitions. IDs are stored as strings to preserve leading zeros in every file format."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME, FLAG = TimestampNTZType(), BooleanType()

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from ``base_schemas`` followed by ``types``. Repeating a column name overrides its type."""
    merged_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | types
    return StructType(
        [StructField(name, data_type) for name, data_type in merged_types.items()]
    )


ORIGINS = columns(oid=LONG, meshblock_id=TEXT, x=DOUBLE, y=DOUBLE)
DESTINATIONS = columns(stop_id=TEXT, centrename=TEXT, x=DOUBLE, y=DOUBLE)
CENTRES = columns(centrename=TEXT, centretype=TEXT)
MESHBLOCKS = columns(mb_code16=TEXT, district=TEXT, dwelling=LONG)
SCENARIOS = columns(start_time=TIME, end_time=TIME, waiting_minutes=DOUBLE)

NODES = columns(node_id=TEXT, x=DOUBLE, y=DOUBLE)
WALK_EDGES = columns(from_node=TEXT, to_node=TEXT, length_m=DOUBLE)

TRIPS = columns(
    trip_id=TEXT,
    route_id=TEXT,
    service_id=TEXT,
    direction_id=INT,
    route_type=INT,
    trip_headsign=TEXT,
)
STOP_TIMES = columns(
    trip_id=TEXT,
    arrival_time=TEXT,
    departure_time=TEXT,
    stop_id=TEXT,
    stop_sequence=INT,
)
CALENDAR = columns(
    service_id=TEXT, **dict.fromkeys(WEEKDAYS, INT), start_date=TEXT, end_date=TEXT
)
CALENDAR_DATES = columns(service_id=TEXT, service_date=TEXT, exception_type=INT)
ROUTES = columns(route_id=TEXT, route_type=INT)

MATRIX = columns(
    meshblock_id=TEXT,
    centre_name=TEXT,
    stop_id=TEXT,
    time_of_day=TIME,
    total_minutes=DOUBLE,
)
MATRIX_FILE = columns(MATRIX, time_of_day=TEXT)
OD_LINES = columns(MATRIX_FILE, origin_oid=LONG, batch_id=LONG, solved_at=TIME)
TYPED_OD_LINES = columns(OD_LINES, time_of_day=TIME)

SERVICE_AREA = columns(
    columns(
        meshblock_id=TEXT, centre_name=TEXT, n=LONG, max_time=DOUBLE, min_time=DOUBLE
    ),
    SCENARIOS,
    label=TEXT,
)
ACCESS_SUMMARY = columns(
    district=TEXT,
    label=TEXT,
    centre_type=TEXT,
    waiting_minutes=DOUBLE,
    dwelling_with_access=LONG,
    total_dwelling=LONG,
    access_percentage=DOUBLE,
    is_region=FLAG,
)

STUDY_TABLES = {
    "origins": ORIGINS,
    "destinations": DESTINATIONS,
    "centres": CENTRES,
    "meshblocks": MESHBLOCKS,
    "scenarios": SCENARIOS,
    "nodes": NODES,
    "walk_edges": WALK_EDGES,
    "trips": TRIPS,
    "stop_times": STOP_TIMES,
    "calendar": CALENDAR,
    "calendar_dates": CALENDAR_DATES,
    "od_lines": OD_LINES,
}

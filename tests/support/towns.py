"""Small test datasets. All names and values are synthetic, and the invalid records are intentional."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rideshed.sources.schemas import STUDY_TABLES

EDGE_CASE_NAMES = [
    "Town Centre",
    "town centre ",
    "King's Gate",
    'Old "Quay", East',
    "North / 100%: a=b\\",
    "Überquérre 東口",
    "two\nlines",
    "#" + "Long " * 60,
]
INVALID_GTFS_TIMES = [None, "", "7:61:00", "48:00:00", "07:30:00\n"]
SCENARIOS = [
    (datetime(2019, 11, day, start), datetime(2019, 11, day, end), wait)
    for day, start, end in ((4, 7, 9), (4, 7, 8), (4, 8, 9), (9, 7, 9))
    for wait in (0.0, 3.0)
]
CALENDAR = [
    ("WEEK", 1, 1, 1, 1, 1, 0, 0, "20191001", "20191231"),
    ("SUN", 0, 0, 0, 0, 0, 0, 1, "20191001", "20191231"),
    ("ENDS", 1, 1, 1, 1, 1, 1, 1, "20191001", "20191104"),
    ("REMOVED", 1, 1, 1, 1, 1, 0, 0, "20191001", "20191231"),
    ("INVALID", 1, 1, 1, 1, 1, 1, 1, "20191001", "20191131"),
    ("REVERSED", 1, 1, 1, 1, 1, 1, 1, "20191231", "20191001"),
]
CALENDAR_DATES = [
    ("ADDED", "20191104", 1),
    ("ADDED", "20191104", 1),
    ("REMOVED", "20191104", 2),
    ("WEEK", "2019114", 2),
]


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(STUDY_TABLES[table])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_town(folder: Path, **tables: list[tuple]) -> str:
    """Write every study table to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in STUDY_TABLES:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def format_gtfs_time(seconds: int) -> str:
    return f"{seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def build_six_stop_town() -> dict[str, list[tuple]]:
    """Build a network small enough to verify by hand. The only footpath, S2 to S3, takes two minutes."""
    schedules = {
        "T1": ("WEEK", {"S1": "07:02", "S2": "07:12", "S4": "07:27", "S6": "07:29"}),
        "T2": ("WEEK", {"S3": "07:14", "S5": "07:31"}),
        "T3": ("WEEK", {"S3": "07:13", "S5": "07:20"}),
        "T4": ("SUN", {"S1": "07:01", "S4": "07:05"}),
        "T5": ("WEEK", {"S1": "08:00", "S2": "08:10", "S4": "08:28", "S6": "08:28"}),
    }
    nodes = {
        "S1": (0, 0),
        "S2": (3000, 0),
        "S3": (3150, 0),
        "S4": (6000, 0),
        "S5": (3150, 3000),
        "S6": (6500, 0),
    }
    return {
        "nodes": [(node, *position) for node, position in nodes.items()],
        "walk_edges": [("S2", "S3", 150), ("S3", "S2", 150)],
        "trips": [
            (trip, f"R{trip}", service, 0, 3, None)
            for trip, (service, _) in schedules.items()
        ],
        "stop_times": [
            (trip, f"{time}:00", f"{time}:00", stop, stop_sequence)
            for trip, (_, stop_times) in schedules.items()
            for stop_sequence, (stop, time) in enumerate(stop_times.items())
        ],
        "calendar": CALENDAR[:2],
        "origins": [(1, "M1", 0, 0), (2, "M2", 3150, -500), (3, "M3", 0, 501)],
        "destinations": [
            ("S4", "Alpha", *nodes["S4"]),
            ("S6", "Alpha", *nodes["S6"]),
            ("S5", "Beta", *nodes["S5"]),
        ],
        "centres": [
            ("Alpha", "Metro"),
            ("Beta", "Strategic"),
            ("King's Gate", "Metro and Strategic"),
        ],
        "meshblocks": [
            ("M1", "North", 10),
            ("M2", "South", 30),
            ("M3", "West", 60),
            ("M4", "North", 40),
        ],
        "scenarios": SCENARIOS[:6],
    }


def generate_messy_town(seed: int) -> dict[str, list[tuple]]:
    """Generate a random town with every kind of data quality issue. Times are coarse so that ties are common."""
    rng = random.Random(seed)

    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    def shuffle_with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10 + 1)
        return rng.sample(rows, len(rows))

    grid_nodes = {
        (east, north): f"{east * 7 + north}" for east in range(12) for north in range(6)
    }
    positions = {
        node: (east * 900.0 - 3000, north * 900.0 - 1000)
        for (east, north), node in grid_nodes.items()
    }
    lengths = [600, 750, 900, 901]
    edges = [
        (
            node,
            grid_nodes[east + dx, north + dy],
            maybe_replace(rng.choice(lengths), 0, -1, None, math.nan, math.inf),
        )
        for (east, north), node in grid_nodes.items()
        for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1), (0, 0))
        if (east + dx, north + dy) in grid_nodes and rng.random() < 0.7
    ]
    edges += [
        ("8", "ghost", 0),
        ("ghost", "8", 0),
        ("ghost", "30", 75),
        ("ghost", "30", 3000),
        ("9", "10", 1e12),
    ]

    stops = [*rng.sample(sorted(positions), 26), "ghost", "nowhere"]
    trips = [("no calls", "idle", "WEEK", None, 3, None)]
    stop_times = [("unknown", "7:30:00", "7:30:00", "unserved", 1)]
    for route in range(9):
        route_stops = rng.choices(stops, k=rng.randint(3, 7))
        for trip_index in range(16):
            trip = f"{route}.{trip_index}"
            service = maybe_replace(
                "WEEK", "SUN", "ENDS", "ADDED", "REMOVED", "INVALID", "NONE"
            )
            dep_s = rng.randrange(6 * 3600 + 2400, 9 * 3600 + 2400, 60)
            if trip_index < 3:
                service, dep_s = (
                    ("SUN", dep_s + 86400),
                    ("WEEK", 86400 + 240 * route),
                    ("WEEK", 120 * route),
                )[trip_index]
            direction = maybe_replace(trip_index % 2, None)
            headsign = maybe_replace("To town", *EDGE_CASE_NAMES)
            trips.append(
                (trip, f"R{route}", service, direction, 2 if route < 3 else 3, headsign)
            )
            for stop_index, stop in enumerate(
                route_stops[:: -1 if trip_index % 2 and route % 3 else 1]
            ):
                arr_s = dep_s + maybe_replace(
                    rng.choice([60, 120, 180, 181]), 0, -min(dep_s, 240)
                )
                dep_s = arr_s + maybe_replace(0, 60, -min(arr_s, 60))
                gtfs_times = [
                    maybe_replace(format_gtfs_time(value), *INVALID_GTFS_TIMES)
                    for value in (arr_s, dep_s)
                ]
                stop_times.append((trip, *gtfs_times, stop, stop_index * 40_000 - 1))

    def random_point_near(node: str) -> tuple:
        x, y = positions[node]
        return maybe_replace(
            x + rng.choice([0, 100, 450]), None, math.nan, 99_000
        ), maybe_replace(y, y - 500, -math.inf)

    codes = [f"{number:03}" for number in range(16)] + ["7"]
    oids = sorted(rng.sample(range(5, 4500), 36))
    origins = [
        (
            oid,
            maybe_replace(rng.choice(codes), None, "unknown"),
            *random_point_near(rng.choice(sorted(positions))),
        )
        for oid in oids
    ]
    destinations = [
        (
            rng.choice(["9", "10", "11", "A"]),
            maybe_replace(rng.choice(EDGE_CASE_NAMES), None),
            *random_point_near(node),
        )
        for node in rng.choices(stops[:26], k=18)
    ]

    od_lines = []
    for oid, code, *_ in origins[::2]:
        for centre in rng.sample(EDGE_CASE_NAMES, 2):
            base_minutes = rng.randint(5, 28)
            coverage = rng.choice([0.1, 0.6, 1, 1, 4])
            for _ in range(int(150 * coverage)):
                day = maybe_replace(4, 9)
                minute = rng.randint(7 * 60 - 2, 9 * 60 + 2)
                time_str = rng.choice(
                    [
                        f"{minute // 60}:{minute % 60:02}",
                        f"{minute // 60:02}:{minute % 60:02}:00",
                    ]
                )
                edge_case_times = (
                    None,
                    "",
                    "2019-11-31 08:00",
                    "2019-11-04 24:00",
                    "2019-11-04T08:00",
                    "2019-11-04 8:00:30",
                )
                batch = rng.randint(1, 9)
                od_lines.append(
                    (
                        code,
                        maybe_replace(centre, centre, None, ""),
                        maybe_replace(rng.choice(["9", "10", "011"]), None, ""),
                        maybe_replace(f"2019-11-{day:02} {time_str}", *edge_case_times),
                        maybe_replace(
                            base_minutes + rng.randint(0, 6) / 2,
                            None,
                            math.nan,
                            -math.inf,
                            27,
                            30,
                            30.01,
                        ),
                        maybe_replace(oid, oid, oid + 1000, -3),
                        batch,
                        datetime(2019, 11, 11)
                        + timedelta(
                            minutes=(batch * 7 % 10) * 500 + rng.randint(0, 1) * 45
                        ),
                    )
                )

    centre_types = [
        "Metro",
        "Strategic",
        "Metro and Strategic",
        "metro",
        "Non-Strategic",
        "Local",
        None,
    ]
    centre_names = [
        None,
        "Nobody's",
        "Town Centre",
        *EDGE_CASE_NAMES[::-1][:6],
        "Town Centre",
    ]
    centres = [(name, rng.choice(centre_types)) for name in centre_names]
    districts = ["North", "north ", "South", "Greater Region", None]
    meshblocks = [
        (code, rng.choice(districts), maybe_replace(rng.randint(1, 90), 0, None))
        for code in [*codes, *codes[:3], None]
    ]
    meshblocks += [
        ("002", "Empty", 0),
        ("003", "Uncounted", None),
        ("remote", "Outback", 5),
        (None, None, None),
    ]
    return {
        "nodes": [(node, *position) for node, position in positions.items()],
        "walk_edges": shuffle_with_duplicates(edges),
        "trips": trips,
        "stop_times": shuffle_with_duplicates(stop_times),
        "calendar": CALENDAR,
        "calendar_dates": CALENDAR_DATES,
        "origins": origins,
        "destinations": shuffle_with_duplicates(destinations),
        "centres": shuffle_with_duplicates(centres),
        "meshblocks": shuffle_with_duplicates(meshblocks),
        "scenarios": shuffle_with_duplicates(SCENARIOS),
        "od_lines": shuffle_with_duplicates(od_lines),
    }

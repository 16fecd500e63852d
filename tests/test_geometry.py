"""Compare nearest-neighbour joins, point clusters and isochrone outlines with brute-force results."""

import math
import random
import re
from itertools import pairwise, product

import pytest

from rideshed.analysis.isochrones import isochrone_outlines
from rideshed.analysis.spatial import cluster_points
from rideshed.operators.nearest import nearest_sites
from tests.support.compare import assert_rows_equal, create_df
from tests.support.exhaustive import transitive_closure

SITES_SCHEMA = "site string, x double, y double"


def generate_skewed_points(seed: int, count: int) -> list[tuple[str, float, float]]:
    """Generate random points, about a third within a few metres of (0, 0), where some share coordinates."""
    rng = random.Random(seed)
    spreads = rng.choices([8, 3000, 9000], k=count)
    return [
        (str(n), *(float(rng.randint(-spread, spread)) for _ in "xy"))
        for n, spread in enumerate(spreads)
    ]


@pytest.mark.parametrize("within_m", [None, 500.0])
def test_nearest_sites(spark, within_m):
    sites = generate_skewed_points(1, 900) + [("lonely", 20_000.0, 0.0)]
    points = generate_skewed_points(2, 300) + [
        ("far", -4e6, 3e6),
        ("at the limit", 20_300.0, 400.0),
        ("beyond", 20_500.01, 0.0),
    ]
    expected = set()
    for _, *point in points:
        distance, site = min(
            (math.dist(point, position), site) for site, *position in sites
        )
        if within_m is None or distance <= within_m:
            expected.add((*point, site, distance))
    invalid_points = [("no x", None, 1.0), ("not a number", 1.0, math.nan)]
    actual = nearest_sites(
        create_df(spark, SITES_SCHEMA, points + invalid_points),
        create_df(spark, SITES_SCHEMA, sites + invalid_points),
        within_m,
    )
    assert_rows_equal(actual, expected)


def test_nearest_sites_is_empty_without_sites(spark):
    assert nearest_sites(
        create_df(spark, SITES_SCHEMA, generate_skewed_points(1, 3)),
        create_df(spark, SITES_SCHEMA, []),
    ).isEmpty()


def test_cluster_points_groups_neighbours_transitively(spark):
    points = generate_skewed_points(3, 400) + [
        ("a", 50_000.0, 0.0),
        ("b", 50_480.0, -640.0),
        ("c", 51_280.5, -640.0),
    ]
    edges = [
        (src, dst)
        for (src, *src_xy), (dst, *dst_xy) in product(points, repeat=2)
        if math.dist(src_xy, dst_xy) <= 800
    ]
    expected = [
        (name, min(cluster), len(cluster))
        for name, cluster in transitive_closure(edges).items()
    ]
    assert_rows_equal(
        cluster_points(create_df(spark, SITES_SCHEMA, points), "site", 800.0).drop(
            "x", "y"
        ),
        expected,
    )


def parse_wkt_rings(wkt: str) -> list[list[tuple[float, ...]]]:
    return [
        [tuple(map(float, vertex.split())) for vertex in ring.split(",")]
        for ring in re.findall(r"\(([^()]+)\)", wkt)
    ]


def contains_point(rings: list, x: float, y: float) -> bool:
    edges = [edge for ring in rings for edge in pairwise(ring)]
    return (
        sum(x1 > x and min(y1, y2) < y < max(y1, y2) for (x1, y1), (_, y2) in edges) % 2
        == 1
    )


def test_outlines_are_valid_polygons_covering_exactly_the_reachable_cells(spark):
    rng = random.Random(4)
    cells = list(product(range(-6, 6), repeat=2))
    times = [5.0, 10.0, 18.0, 30.0]
    grid = [
        (centre, *cell, rng.choice(times))
        for centre in "AB"
        for cell in rng.sample(cells, 115)
    ]
    schema = "centre_name string, grid_x long, grid_y long, min_time double"
    outlines = isochrone_outlines(create_df(spark, schema, grid))

    covered, n_holes = [], 0
    for centre, minutes, n_cells, area_km2, outline in outlines.collect():
        rings = parse_wkt_rings(outline)
        areas = [
            sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(ring)) / 2e6
            for ring in rings
        ]
        assert all(
            ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 for ring in rings
        )
        assert areas[0] > 0 and all(area < 0 for area in areas[1:])
        assert sum(areas) == area_km2 == n_cells / 4
        covered += [
            (centre, minutes, x, y)
            for x, y in cells
            if contains_point(rings, x * 500 + 250, y * 500 + 250)
        ]
        n_holes += len(rings) - 1
    assert n_holes
    assert_rows_equal(
        covered,
        [
            (centre, band, x, y)
            for centre, x, y, time in grid
            for band in (10, 20, 30)
            if time <= band
        ],
    )

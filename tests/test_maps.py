import math
import random

import pytest

from mastwatch.jobs.dashboard import publish_tiles
from mastwatch.operators import hotspots, maps, sites
from mastwatch.operators.cleaning import clean
from tests.support import make_df, readings, collect_sorted_rows


def test_with_tile_maps_known_points_to_expected_tiles(spark):
    expected_tiles = {
        (36.71881, 10.13781): (135, 99),
        (35.46067, 8.4375): (134, 100),
        (None, None): (128, 128),
        (-33.9, -70.7): (77, 153),
        (90.0, -180.0): (0, 0),
        (-90.0, 180.0): (255, 255),
        (95.0, 10.0): (None, None),
    }
    df = readings(
        spark, [{"latitude": lat, "longitude": lon} for lat, lon in expected_tiles]
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(maps.with_tile(df, 8), "row_id", "x", "y")
    ] == list(expected_tiles.values())


def test_reading_one_zoom_level_prunes_other_partitions(spark, tmp_path):
    tiles = publish_tiles(
        readings(spark, [{"latitude": 36.0, "longitude": 10.0}] * 2), str(tmp_path)
    )
    assert collect_sorted_rows(tiles.read([3]), "zoom", "x", "y", "n_rows") == [
        (3, 4, 3, 2)
    ]
    assert all("zoom=3/" in path for path in tiles.read([3]).inputFiles())


def test_missing_coordinates_are_repaired_before_and_after_cleaning(spark):
    parsed_df = readings(
        spark,
        [
            {"enodeb_name": "S", "latitude": lat, "longitude": 10.0}
            for lat in (None, None, 36.0)
        ],
    )
    for df in (parsed_df, clean(parsed_df)):
        assert collect_sorted_rows(sites.repair_coordinates(df), "origin", "lat") == [
            ("own", 36.0),
            ("site", 36.0),
            ("site", 36.0),
        ]


def great_circle_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371.0088 * math.asin(math.sqrt(haversine))


def test_nearest_sites_match_brute_force_search(spark, any_size):
    rng = random.Random(3)
    points = [(36.8, 10.2)] * 150
    points += [
        (36.8 + rng.gauss(0, sigma), 10.2 + rng.gauss(0, sigma))
        for sigma in (1e-5, 1e-3, 0.1, 1)
        for _ in range(60)
    ]
    points += [(rng.uniform(89.95, 90), rng.uniform(-180, 180)) for _ in range(15)] + [
        (90.0, 0.0),
        (90.0, 90.0),
    ]
    points += [
        (rng.uniform(-0.05, 0.05), rng.choice([-1, 1]) * rng.uniform(179.95, 180))
        for _ in range(15)
    ]
    points += [
        (20 + 0.01 * row, 0.01 * column) for row in range(4) for column in range(-2, 3)
    ]
    rng.shuffle(points)
    points_by_site = {f"site{i}": point for i, point in enumerate(points)}
    expected = []
    for name, point in points_by_site.items():
        distances = (
            (great_circle_km(point, points_by_site[other]), other)
            for other in points_by_site
            if other != name
        )
        nearest = sorted(
            (round(distance, 6), other)
            for distance, other in distances
            if distance <= 10
        )[:3]
        expected += [(name, rank, other) for rank, (_, other) in enumerate(nearest, 1)]
    summary_df = make_df(
        spark,
        [(name, *point, 1.0) for name, point in points_by_site.items()],
        "enodeb_name string, lat double, lon double, load double",
    )
    assert collect_sorted_rows(
        sites.nearest_sites(summary_df), "enodeb_name", "rank", "neighbour"
    ) == sorted(expected)


def reference_hotspots(tiles):
    """Map each tile to the minimum (x, y) and the size of its connected component."""
    hotspot_by_tile, unvisited = {}, set(tiles)
    while unvisited:
        component = [unvisited.pop()]
        for x, y in component:
            neighbours = unvisited & {
                (x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            }
            unvisited -= neighbours
            component += neighbours
        hotspot_by_tile |= dict.fromkeys(component, (*min(component), len(component)))
    return hotspot_by_tile


@pytest.mark.parametrize("zoom", [9, 15])
def test_hotspots_merge_connected_tiles_across_block_boundaries(spark, any_size, zoom):
    rng = random.Random(4)
    center = 2 ** (zoom - 1)
    max_index = 2**zoom - 1
    tiles = {
        (center + rng.randrange(-25, 25), center + rng.randrange(-25, 25))
        for _ in range(1100)
    }
    u_turn_x = min(9000, max_index - 10)
    tiles |= {(x, y) for x in range(5, u_turn_x) for y in (3, 5)} | {(u_turn_x, 4)}
    tiles |= {(step, max_index - step) for step in range(min(1500, center - 40))} | {
        (0, 100),
        (max_index, 100),
    }
    tiles_df = make_df(
        spark,
        [(zoom, x, y, 2) for x, y in tiles],
        "zoom int, x int, y int, n_hot bigint",
    )
    clustered = collect_sorted_rows(
        hotspots.cluster_tiles(tiles_df, zoom),
        "x",
        "y",
        "hotspot_x",
        "hotspot_y",
        "hotspot_tiles",
        "hotspot_readings",
    )
    assert {row[:2]: row[2:] for row in clustered} == {
        tile: (*hotspot, 2 * hotspot[2])
        for tile, hotspot in reference_hotspots(tiles).items()
    }

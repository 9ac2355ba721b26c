"""Tests comparing distance joins and graph operators with brute-force reference results."""

import heapq
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spokewind.functions.geo import EARTH_RADIUS_M
from spokewind.operators import graph, spatial
from tests.comparing import collect_sorted_rows

RADIUS_M = 500.0


def make_points() -> list[tuple]:
    """Generate date line, equator, polar and dense clusters, plus co-located points and an outlier."""
    rng = random.Random(3)
    clusters = [
        (10, 180, 0.012, 0.012),
        (0, 0, 0.012, 0.012),
        (89.99, 0, 0.01, 180),
        (48, 2, 1e-4, 1e-4),
    ]
    coordinates = [
        (
            lat + rng.uniform(-lat_spread, lat_spread),
            (lng + rng.uniform(-lng_spread, lng_spread) + 180) % 360 - 180,
        )
        for lat, lng, lat_spread, lng_spread in clusters
        for _ in range(40)
    ]
    coordinates += [coordinates[0]] * 10 + [(-60.0, 60.0)]
    return [
        ("ab"[number % 4 == 0], number, *lat_lng)
        for number, lat_lng in enumerate(coordinates)
    ]


def haversine_metres(point: tuple, other: tuple) -> float:
    (lat, lng), (other_lat, other_lng) = (
        map(math.radians, p[2:]) for p in (point, other)
    )
    lng_term = (
        math.cos(lat) * math.cos(other_lat) * math.sin((other_lng - lng) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.sqrt(math.sin((other_lat - lat) / 2) ** 2 + lng_term))
    )


def expected_pairs_within_radius() -> list[tuple[int, int, float]]:
    points = make_points()
    pairs = (
        (a[1], b[1], haversine_metres(a, b))
        for a in points
        for b in points
        if a[0] == b[0]
    )
    return [pair for pair in pairs if pair[2] <= RADIUS_M]


def expected_components(edges) -> set[frozenset]:
    components = {}
    for source, target in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def group_by_label(labelled_rows) -> set[frozenset]:
    groups = defaultdict(set)
    for member, *label in labelled_rows:
        groups[tuple(label)].add(member)
    return set(map(frozenset, groups.values()))


@pytest.fixture(params=["roomy", "crowded"])
def points(request, spark, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(spatial, "CROWD", 4)
    schema = "town string, number int, lat double, lng double"
    return spark.createDataFrame(make_points(), schema)


def test_pairs_within_returns_all_pairs_in_radius(points):
    result_df = spatial.pairs_within(
        points, spatial.as_targets(points, ["town"]), ["town"], RADIUS_M
    )
    rows = collect_sorted_rows(result_df.select("number", "other_number", "distance_m"))
    assert rows == [
        pytest.approx(pair, abs=1e-6) for pair in expected_pairs_within_radius()
    ]


def test_nearest_within_breaks_ties_and_keeps_unmatched_points(points):
    is_query_point = F.col("number") % 2 == 0
    query_df = points.filter(is_query_point)
    targets_df = spatial.as_targets(points.filter(~is_query_point), ["town"])
    result_df = spatial.nearest_within(
        query_df, targets_df, ["town"], RADIUS_M, "other_number"
    )
    candidates = sorted(
        ((d, b, a) for a, b, d in expected_pairs_within_radius() if b % 2), reverse=True
    )
    nearest = {query_id: target_id for _, target_id, query_id in candidates}
    expected = [
        (number, nearest.get(number)) for number in range(0, len(make_points()), 2)
    ]
    assert collect_sorted_rows(result_df.select("number", "other_number")) == expected


def test_cluster_by_distance_matches_components_of_pairs_in_radius(points):
    result_df = spatial.cluster_by_distance(points, ["town"], RADIUS_M).select(
        "number", "town", "group"
    )
    assert group_by_label(result_df.collect()) == expected_components(
        pair[:2] for pair in expected_pairs_within_radius()
    )


@pytest.mark.parametrize(
    "session, edges_per_block", [("spark", 1), ("unbroadcast", 150)]
)
def test_connected_components_handles_chain_star_and_cycle(
    request, monkeypatch, session, edges_per_block
):
    monkeypatch.setattr(graph, "EDGES_PER_BLOCK", edges_per_block)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(-1, -leaf) for leaf in range(2, 100)] + [
        (500, 501),
        (501, 502),
        (502, 500),
    ] * 2
    edges_df = request.getfixturevalue(session).createDataFrame(
        edges, "source long, target long"
    )
    edges_df = edges_df.withColumn("place", F.xxhash64("source", "target"))
    result_df = graph.connected_components(edges_df, []).select("node", "component")
    assert group_by_label(result_df.collect()) == expected_components(edges)


@pytest.mark.parametrize("edges_per_block", [40, 10_000])
def test_cheapest_paths_minimises_each_cost_independently(
    spark, monkeypatch, edges_per_block
):
    monkeypatch.setattr(graph, "EDGES_PER_BLOCK", edges_per_block)
    rng = random.Random(4)
    endpoints = [
        (node, (node + rng.randint(-4, 9)) % 70) for node in range(80) for _ in range(3)
    ]
    edges = [(*pair, float(rng.choice((0, 1, 5, 30))), 1.0) for pair in endpoints]

    def dijkstra(cost_index: int) -> dict[int, float]:
        min_costs, queue = {}, [(0.0, 0), (0.0, 40)]
        while queue:
            total_cost, node = heapq.heappop(queue)
            if node not in min_costs:
                min_costs[node] = total_cost
                for edge in (edge for edge in edges if edge[0] == node):
                    heapq.heappush(queue, (total_cost + edge[cost_index], edge[1]))
        return min_costs

    edges_df = spark.createDataFrame(
        edges, "source int, target int, length double, hops double"
    )
    result_df = graph.cheapest_paths(
        edges_df.withColumn("place", F.col("source")),
        spark.createDataFrame(
            [(0, 0, 0), (40, 0, 0)], "node int, length int, hops int"
        ),
        [],
        ["length", "hops"],
    )
    lengths, hops = dijkstra(2), dijkstra(3)
    assert collect_sorted_rows(result_df) == [
        (node, lengths[node], hops[node]) for node in sorted(lengths)
    ]

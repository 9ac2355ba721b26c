"""Distance-based spatial joins.

Positions are indexed in a 3D Cartesian grid, which has no discontinuity at the antimeridian and
no distortion at the poles. With cells twice as wide as the search radius, everything in range of a
point lies in its eight nearest cells, so a distance join becomes an equi-join on cells.

*Points* have ``lat`` and ``lng``; *targets* have ``other_lat`` and ``other_lng``. Only rows with
matching ``keys`` are compared. Both sides are read more than once, so pass materialized DataFrames.
"""

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewind.functions.geo import cartesian_m, distance_m
from spokewind.operators.graph import connected_components
from spokewind.operators.joins import SizedFrame, lookup_join, row_bytes, salted_join
from spokewind.operators.ranking import first_per
from spokewind.sources.scratch import materialize

# A cell with more rows than this is dense: its comparisons are pruned or split across tasks.
CROWD = 256

_CELL_KEYS = ("_x", "_y", "_z")
_ROUNDING_MARGIN = 1 + 1e-6
_MIN_RADIUS_M = 0.1


class _Grid(NamedTuple):
    """Targets indexed by grid cell for one search radius, and whether any cell is dense."""

    homes: SizedFrame
    radius_m: float
    is_crowded: bool


def as_targets(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefix every non-key column name with ``other_``."""
    return points.toDF(
        *(name if name in keys else f"other_{name}" for name in points.columns)
    )


def pairs_within(
    points: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    condition: Column | None = None,
) -> DataFrame:
    """Return all point-target pairs at most ``radius_m`` apart, with their ``distance_m``."""
    return _join_on_cells(
        _explode_probe_cells(points, radius_m),
        _assign_target_cells(targets, radius_m),
        keys,
        radius_m,
        condition,
    )


def nearest_within(
    points: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    tie: str,
) -> DataFrame:
    """Left-join each distinct point to its nearest target in range, adding ``distance_m``.

    Ties are broken by the smallest ``tie`` value. If targets are dense, the search starts at a
    small radius and expands only for points that are still unmatched, which avoids an all-pairs
    comparison in dense areas.
    """
    grids = [_build_grid(targets, keys, radius_m)]
    if grids[0].is_crowded:
        # Deduplicate co-located targets: no radius separates them, and only one can be selected.
        targets = materialize(
            first_per(targets, [*keys, "other_lat", "other_lng"], [tie])
        )
        grids = [_build_grid(targets, keys, radius_m)]
    while grids[-1].is_crowded and grids[-1].radius_m > _MIN_RADIUS_M:
        grids.append(_build_grid(targets, keys, grids[-1].radius_m / 4))

    is_matched = F.col("distance_m").isNotNull()
    result = _nearest(points, grids.pop(), keys, tie)
    for grid in reversed(grids):
        result = materialize(result)
        unmatched = result.filter(~is_matched).select(*points.columns)
        result = result.filter(is_matched).unionByName(
            _nearest(unmatched, grid, keys, tie)
        )
    return result


def cluster_by_distance(
    points: DataFrame, keys: Sequence[str], radius_m: float
) -> DataFrame:
    """Add a ``group`` label that points share if and only if hops of up to ``radius_m`` link them.

    Points need a ``number`` that is unique within their keys. Points in the same small cell are all
    in range of each other and start as one group, so only points in different groups are compared.
    Dense data is first merged using one representative per group, which prunes most comparisons.
    """
    cell_columns = _cell_coordinates(
        "lat", "lng", radius_m / math.sqrt(3) / _ROUNDING_MARGIN
    )
    point_cells = points.withColumns(cell_columns)
    cell_labels = point_cells.groupBy(*keys, *_CELL_KEYS).agg(
        F.min("number").alias("group")
    )
    grouped = materialize(
        lookup_join(point_cells, cell_labels, [*keys, *_CELL_KEYS]).drop(*_CELL_KEYS)
    )

    if _build_grid(as_targets(points, keys), keys, radius_m).is_crowded:
        representatives = grouped.filter(F.col("number") == F.col("group"))
        grouped = materialize(_merge_groups(grouped, representatives, keys, radius_m))
    return _merge_groups(grouped, grouped, keys, radius_m)


def _merge_groups(
    grouped: DataFrame, members: DataFrame, keys: Sequence[str], radius_m: float
) -> DataFrame:
    """Merge groups that have ``members`` within ``radius_m`` of each other."""
    locations = members.select(*keys, "group", "lat", "lng").distinct()
    target_cells = _assign_target_cells(as_targets(locations, keys), radius_m)
    cell_groups = target_cells.select(*keys, *_CELL_KEYS, "other_group").distinct()
    is_ordered_pair = F.col("group") < F.col("other_group")
    probes = lookup_join(
        _explode_probe_cells(locations, radius_m),
        cell_groups,
        [*keys, *_CELL_KEYS],
        condition=is_ordered_pair,
    )
    edges = (
        _join_on_cells(probes, target_cells, [*keys, "other_group"], radius_m, None)
        .groupBy(
            *keys, F.col("group").alias("source"), F.col("other_group").alias("target")
        )
        .agg(F.min("lat").alias("place"))
    )
    components = connected_components(edges, keys).withColumnRenamed("node", "group")
    return (
        lookup_join(grouped, components, [*keys, "group"], "left")
        .withColumn("group", F.coalesce("component", "group"))
        .drop("component")
    )


def _join_on_cells(
    probes: DataFrame,
    target_cells: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    condition: Column | None,
) -> DataFrame:
    distance = _distance()
    in_range = distance <= radius_m
    join_condition = in_range if condition is None else condition & in_range
    joined = salted_join(
        probes,
        target_cells,
        [*keys, *_CELL_KEYS],
        condition=join_condition,
        rows_per_share=CROWD,
    )
    return joined.drop(*_CELL_KEYS).withColumn("distance_m", distance)


def _build_grid(targets: DataFrame, keys: Sequence[str], radius_m: float) -> _Grid:
    target_cells = _assign_target_cells(targets, radius_m)
    max_cell_rows, row_count, size_bytes = (
        target_cells.groupBy(*keys, *_CELL_KEYS)
        .agg(F.count("*").alias("count"), F.sum(row_bytes(target_cells)).alias("size"))
        .agg(F.max("count"), F.sum("count"), F.sum("size"))
        .fillna(0)
        .first()
    )
    return _Grid(
        SizedFrame(target_cells, row_count, size_bytes), radius_m, max_cell_rows > CROWD
    )


def _nearest(
    points: DataFrame, grid: _Grid, keys: Sequence[str], tie: str
) -> DataFrame:
    """Find each point's nearest target, falling back to a null candidate if none is in range."""
    probes = _explode_probe_cells(points, grid.radius_m)
    in_range = _distance() <= grid.radius_m
    candidates = (
        lookup_join(probes, grid.homes, [*keys, *_CELL_KEYS], condition=in_range)
        .withColumn("distance_m", _distance())
        .drop(*_CELL_KEYS)
        .unionByName(points, allowMissingColumns=True)
        .withColumn("_none", F.col("distance_m").isNull())
    )
    return first_per(candidates, points.columns, ["_none", "distance_m", tie]).drop(
        "_none"
    )


def _distance() -> Column:
    return distance_m(
        F.col("lat"), F.col("lng"), F.col("other_lat"), F.col("other_lng")
    )


def _cell_size(radius_m: float) -> float:
    return 2 * max(radius_m, _MIN_RADIUS_M) * _ROUNDING_MARGIN


def _cell_coordinates(
    lat: str, lng: str, cell_size_m: float, shift: float = 0.0
) -> dict[str, Column]:
    axes = cartesian_m(F.col(lat), F.col(lng))
    return {
        name: F.floor(axis / cell_size_m + shift)
        for name, axis in zip(_CELL_KEYS, axes)
    }


def _assign_target_cells(targets: DataFrame, radius_m: float) -> DataFrame:
    """Add the coordinates of the grid cell that contains each target."""
    return targets.withColumns(
        _cell_coordinates("other_lat", "other_lng", _cell_size(radius_m))
    )


def _explode_probe_cells(points: DataFrame, radius_m: float) -> DataFrame:
    """Explode each point into one row per cell that could contain a target within ``radius_m``."""
    cell_offsets = F.lit(
        [list(offset) for offset in itertools.product((0, 1), repeat=3)]
    )
    return (
        points.withColumns(
            _cell_coordinates("lat", "lng", _cell_size(radius_m), shift=-0.5)
        )
        .withColumn("_corner", F.explode(cell_offsets))
        .withColumns(
            {
                name: F.col(name) + F.col("_corner")[i]
                for i, name in enumerate(_CELL_KEYS)
            }
        )
        .drop("_corner")
    )

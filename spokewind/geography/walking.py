"""Jobs on the walking graph, whose edges connect nearby stations in the same contract."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.functions.geo import hilbert_index
from spokewind.geography.proximity import CONTRACT_KEYS, WALK_RADIUS_M
from spokewind.operators.graph import cheapest_paths
from spokewind.operators.joins import lookup_join
from spokewind.operators.spatial import (
    as_targets,
    cluster_by_distance,
    nearest_within,
    pairs_within,
)
from spokewind.sources import tables
from spokewind.sources.scratch import materialize
from spokewind.stations.readings import STATION_KEY, latest_station_positions


def station_walk_clusters(
    spark: SparkSession, data_dir: str, link_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Cluster stations into the connected components of the walking graph.

    Each cluster is identified by its lowest station number.
    """
    snapshots = tables.station_snapshots(spark, data_dir)
    stations = materialize(latest_station_positions(snapshots, "bike_stands"))
    clustered = cluster_by_distance(stations, CONTRACT_KEYS, link_m)
    cluster_keys = [*CONTRACT_KEYS, "group"]
    totals = clustered.groupBy(cluster_keys).agg(
        F.min("number").alias("cluster_number"),
        F.count("*").alias("cluster_size"),
        F.sum(F.coalesce("bike_stands", F.lit(0))).alias("cluster_stands"),
    )
    return lookup_join(clustered, totals, cluster_keys).select(
        *STATION_KEY, "cluster_number", "cluster_size", "cluster_stands"
    )


def station_walk_to_banking(
    spark: SparkSession, data_dir: str, link_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Compute each station's shortest distance to a payment terminal in the walking graph.

    ``walk_m`` is the minimum total distance and ``hops`` is the minimum number of edges; they may
    come from different paths. Both are null if no terminal is reachable.
    """
    stations = materialize(
        latest_station_positions(tables.station_snapshots(spark, data_dir), "banking")
    )
    terminals = stations.filter("banking").drop("banking")
    non_terminals = stations.filter(~F.col("banking").eqNullSafe(True))

    # Co-located stations share one node. No path is shorter than a direct edge, so nodes adjacent
    # to a terminal are resolved immediately, and only edges into the remaining nodes are needed.
    location_keys = [*CONTRACT_KEYS, "lat", "lng"]
    nodes = non_terminals.groupBy(location_keys).agg(F.min("number").alias("node"))
    nearest = nearest_within(
        nodes,
        as_targets(terminals, CONTRACT_KEYS),
        CONTRACT_KEYS,
        link_m,
        tie="other_number",
    )
    hilbert_key = hilbert_index(F.col("lat"), F.col("lng")).alias("place")
    nodes = materialize(
        nearest.select(
            *location_keys, "node", hilbert_key, F.col("distance_m").alias("walk_m")
        )
    )

    is_resolved = F.col("walk_m").isNotNull()
    reachable = _filter_connected_to_goals(nodes, is_resolved, link_m)
    unresolved = as_targets(
        reachable.filter(~is_resolved).select(*location_keys, "node"), CONTRACT_KEYS
    )
    is_other_node = F.col("node") != F.col("other_node")
    edges = pairs_within(
        reachable, unresolved, CONTRACT_KEYS, link_m, is_other_node
    ).select(
        *CONTRACT_KEYS,
        "place",
        F.col("node").alias("source"),
        F.col("other_node").alias("target"),
        F.col("distance_m").alias("walk_m"),
        F.lit(1).alias("hops"),
    )
    source_nodes = nodes.filter(is_resolved).withColumn("hops", F.lit(1))
    paths = cheapest_paths(edges, source_nodes, CONTRACT_KEYS, ["walk_m", "hops"])

    location_paths = nodes.select(*location_keys, "node").join(
        paths, [*CONTRACT_KEYS, "node"]
    )
    station_paths = lookup_join(non_terminals, location_paths, location_keys, "left")
    return station_paths.select(
        *STATION_KEY, "walk_m", F.col("hops").cast("int")
    ).unionByName(
        terminals.select(
            *STATION_KEY, F.lit(0.0).alias("walk_m"), F.lit(0).alias("hops")
        )
    )


def _filter_connected_to_goals(
    nodes: DataFrame, is_goal: Column, link_m: float
) -> DataFrame:
    """Keep nodes whose connected component contains a goal, without enumerating all edges."""
    numbered = nodes.withColumn("number", F.col("node"))
    clustered = materialize(cluster_by_distance(numbered, CONTRACT_KEYS, link_m))
    cluster_keys = [*CONTRACT_KEYS, "group"]
    goal_clusters = clustered.filter(is_goal).select(cluster_keys).distinct()
    return materialize(
        lookup_join(clustered, goal_clusters, cluster_keys, "semi").select(
            *nodes.columns
        )
    )

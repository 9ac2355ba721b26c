"""Distributed connected components and shortest paths.

A node is an integer that is unique within its ``keys``. An edge has the keys, a ``source``, a
``target`` and a locality sort key, ``place``. Edges are sorted by it and split into blocks of
bounded size. Each iteration solves every block in a task and then merges the results across blocks.
``place`` does not affect the result, but better locality means fewer iterations.

Every iteration ends in a reliable checkpoint, which truncates the lineage and allows recovery from
executor loss without starting over.
"""

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewind.operators.blocks import local_shortest_paths, local_component_roots
from spokewind.operators.joins import SizedFrame, lookup_join, measure
from spokewind.sources.scratch import materialize, materialize_observing

EDGES_PER_BLOCK = 250_000


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by a member node.

    Uses randomised contraction (after Bögeholz, Brand and Todor, 2020): every node merges into the
    node with the lowest hash that it is connected to within a block. Each iteration removes a
    fraction of the nodes of any graph, including long chains.
    """
    labels = None
    for seed in itertools.count():
        blocks = _assign_blocks(edges, keys)
        roots = _find_roots(blocks, keys, seed)
        if labels is None:
            labels = roots.rows.withColumnRenamed("head", "component")
        else:
            labels = materialize(_replace_with_roots(labels, "component", roots, keys))
        remaining = measure(
            _replace_with_roots(
                _replace_with_roots(blocks, "source", roots, keys),
                "target",
                roots,
                keys,
            )
            .where(F.col("source") != F.col("target"))
            .groupBy(*keys, "source", "target")
            .agg(F.min("place").alias("place"))
        )
        if remaining.row_count == 0:
            return labels
        edges = remaining.rows


def cheapest_paths(
    edges: DataFrame,
    start_nodes: DataFrame,
    keys: Sequence[str],
    cost_cols: Sequence[str],
) -> DataFrame:
    """Compute the minimum total of each cost from any start node to each reachable ``node``.

    ``start_nodes`` holds a ``node`` and its initial costs. Edges are directed with non-negative
    costs, and each cost is minimised independently. An iteration solves every block with an
    improved source node, so a path takes one iteration per block crossed rather than one per edge.
    """
    weights = [F.col(cost).cast("double").alias(f"step_{cost}") for cost in cost_cols]
    blocks = _assign_blocks(
        edges.select(*keys, "source", "target", "place", *weights), keys
    )

    min_costs = start_nodes.select(
        *keys, "node", *(F.col(cost).cast("double") for cost in cost_cols)
    )
    output_schema = min_costs.schema.toNullable()
    min_costs, num_improved = _merge_min_costs(
        min_costs.limit(0), min_costs, keys, cost_cols
    )
    while num_improved:
        source_costs = min_costs.withColumnRenamed("node", "source")
        edges_with_costs = lookup_join(blocks, source_costs, [*keys, "source"], "left")
        active_blocks = edges_with_costs.where("improved").select("block").distinct()
        candidates = (
            edges_with_costs.join(active_blocks, "block", "semi")
            .groupBy("block")
            .applyInPandas(
                lambda block: local_shortest_paths(block, keys, cost_cols),
                output_schema,
            )
        )
        min_costs, num_improved = _merge_min_costs(
            min_costs.drop("improved"), candidates, keys, cost_cols
        )
    return min_costs.drop("improved")


def _find_roots(blocks: DataFrame, keys: Sequence[str], seed: int) -> SizedFrame:
    """Find the root (``head``) that each ``node`` merges into."""
    output_cols = (
        F.lit(None).cast("bigint").alias(name) for name in ("node", "head", "draw")
    )
    candidates = blocks.groupBy("block").applyInPandas(
        lambda block: local_component_roots(block, keys, seed),
        blocks.select(*keys, *output_cols).schema,
    )
    return measure(
        candidates.groupBy(*keys, "node").agg(F.min_by("head", "draw").alias("head"))
    )


def _replace_with_roots(
    rows: DataFrame, node_col: str, roots: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each node in ``node_col`` with its root; nodes with no edges left are unchanged."""
    lookup = replace(roots, rows=roots.rows.withColumnRenamed("node", node_col))
    joined = lookup_join(rows, lookup, [*keys, node_col], "left")
    return joined.withColumn(node_col, F.coalesce("head", node_col)).select(
        *rows.columns
    )


def _merge_min_costs(
    known: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    cost_cols: Sequence[str],
) -> tuple[DataFrame, int]:
    """Return each node's minimum costs and ``improved`` flag, and the number of improved nodes."""
    improved = F.lit(False)
    for cost in cost_cols:
        improved |= ~F.min(cost).eqNullSafe(F.min(F.when(F.col("_known"), F.col(cost))))
    min_costs = (
        known.withColumn("_known", F.lit(True))
        .unionByName(candidates.withColumn("_known", F.lit(False)))
        .groupBy(*keys, "node")
        .agg(
            *(F.min(cost).alias(cost) for cost in cost_cols), improved.alias("improved")
        )
    )
    materialized, metrics = materialize_observing(
        min_costs, news=F.count_if("improved")
    )
    return materialized, metrics["news"]


def _assign_blocks(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``block`` ID, materialized before use because it depends on the sort's sampling."""
    block_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(EDGES_PER_BLOCK)
    )
    return materialize(
        edges.orderBy(*keys, "place", "source").withColumn("block", block_id)
    )

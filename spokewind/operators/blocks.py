"""What one task does with one bounded block of a graph's edges."""

import heapq
import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Tasks carry this module's code with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_component_roots(
    block: pd.DataFrame, keys: Sequence[str], seed: int
) -> pd.DataFrame:
    """Each ``node`` with the ``head`` of its component in the block: the one of lowest ``draw``.

    A node's draw depends only on itself and the seed, so all blocks agree on it.
    """
    nodes, source, target = _index_nodes(block, keys)
    draws = pd.util.hash_array(nodes["node"].to_numpy("int64") ^ seed).view("int64")
    by_draw = np.argsort(draws, kind="stable")
    rank = np.argsort(by_draw)
    parent = np.arange(len(nodes))
    while ((ends := parent[rank[[source, target]]])[0] != ends[1]).any():
        np.minimum.at(parent, ends.max(axis=0), ends.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    head = by_draw[parent[rank]]
    return nodes.assign(head=nodes["node"].to_numpy()[head], draw=draws[head])


def local_shortest_paths(
    block: pd.DataFrame, keys: Sequence[str], costs: Sequence[str]
) -> pd.DataFrame:
    """The least of each cost for every ``node`` that can be reached within the block.

    An edge has each cost's total at its source, if known, and its own ``step_<cost>``.
    """
    nodes, source, target = _index_nodes(block, keys)
    for cost in costs:
        known = np.full(len(nodes), math.inf)
        known[source] = block[cost].fillna(math.inf)
        edges = zip(source.tolist(), target.tolist(), block[f"step_{cost}"].tolist())
        nodes[cost] = _dijkstra(known.tolist(), edges)
    return nodes[np.isfinite(nodes[costs[0]])]


def _index_nodes(block: pd.DataFrame, keys: Sequence[str]):
    """The block's distinct nodes, and for each edge the places of its source and target."""
    ends = pd.concat(
        [block[list(keys)].assign(node=block[end]) for end in ("source", "target")]
    )
    places = ends.groupby([*keys, "node"], sort=False, dropna=False).ngroup().to_numpy()
    return ends.drop_duplicates().reset_index(drop=True), *np.split(places, 2)


def _dijkstra(least: list[float], edges) -> list[float]:
    leaving = [[] for _ in least]
    for source, target, step in edges:
        leaving[source].append((target, step))
    queue = sorted(
        (total, node) for node, total in enumerate(least) if total < math.inf
    )
    while queue:
        total, node = heapq.heappop(queue)
        if total == least[node]:
            for target, step in leaving[node]:
                if total + step < least[target]:
                    least[target] = total + step
                    heapq.heappush(queue, (total + step, target))
    return least

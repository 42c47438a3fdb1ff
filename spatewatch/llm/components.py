"""Distributed connected components (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from spatewatch.llm.batches import Batches, map_batches
from spatewatch.llm.tables import Groups, join_groups, store

LINK = "node long, root long"

_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` has two long columns. Each task first contracts its own edges into stars, which is enough
    for a small graph. Large-star and small-star steps then repeat until only stars remain. Each iteration
    is materialized, and a component of n nodes needs O(log^2 n) iterations.
    """
    edges = edges.toDF("node", "root")
    while True:
        edges = store(
            map_batches(
                edges.hint("rebalance", "root"), _contract_local_components, LINK
            ).distinct(),
            "stars",
        )
        inner_nodes = _inner_nodes(edges)
        if not inner_nodes.facts["rows"]:
            return edges
        edges = _small_star(_large_star(edges, inner_nodes))


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``. Each node should have few rows, to avoid join skew."""
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a copy of ``roots`` with the components of each ``left`` and ``right`` pair merged.

    ``roots`` maps each index to the smallest index in its component.
    """
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left, right = np.sort(
            [roots[left[is_unmerged]], roots[right[is_unmerged]]], axis=0
        )
        np.minimum.at(roots, right, left)
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _contract_local_components(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = np.concatenate(
            [batch[name].to_numpy() for name in ("node", "root") for batch in chunk]
        )
        nodes, inverse = np.unique(endpoints, return_inverse=True)
        roots = nodes[union_components(np.arange(len(nodes)), *inverse.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _inner_nodes(edges: DataFrame) -> Groups:
    """Find nodes with multiple edges and a smaller neighbour, with the smallest as ``least``. Stars have none."""
    endpoints = edges.selectExpr("node AS root", "root AS least").union(
        edges.selectExpr("root", "root AS least")
    )
    nodes = endpoints.groupBy("root").agg(
        F.min("least").alias("least"), count("*").alias("members")
    )
    return Groups.measured(nodes.filter("least < root AND members > 1"))


def _large_star(edges: DataFrame, inner_nodes: Groups) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    return inner_nodes.join(edges, "root").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbour_stats = edges.groupBy("node").agg(
        F.min("root").alias("least"), count("*").alias("members")
    )
    joined = join_groups(edges, neighbour_stats.filter("members > 1"), "node")
    return joined.selectExpr(
        "if(least < root, root, node) AS node", "coalesce(least, root) AS root"
    )

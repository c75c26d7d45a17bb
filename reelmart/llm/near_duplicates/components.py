"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.workers import distribute_package
from reelmart.operators.skew import salted_join
from reelmart.scratch import Stage

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, stage: Stage, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce undirected ``(node, other)`` edges to one edge from each node to the minimum node of its component.

    The minimum nodes themselves get no row. This alternates the large-star and small-star steps of Kiveris et al.
    (2014), using a per-task union-find as the small-star step. A task buffers at most about twice
    ``links_per_task`` edges at a time, and a node's larger neighbours are never collected into a single task.
    """
    distribute_package(edges.sparkSession)
    edges = stage(edges.select("node", "other"))
    while (num_partitions := math.ceil(edges.count() / links_per_task)) > 1:
        edges = stage(
            _contract_edges(
                _large_star(edges).repartition(num_partitions, "node"), links_per_task
            )
        )
        if _is_star_forest(edges):
            return edges
    return stage(_contract_edges(edges.coalesce(1), links_per_task))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    neighbours = _symmetrize_edges(edges)
    min_nodes = neighbours.groupBy("node").agg(
        F.least("node", F.min("other")).alias("least")
    )
    larger_neighbours = salted_join(
        neighbours.filter("other > node"), min_nodes, "node", spread="other"
    )
    return larger_neighbours.selectExpr("other AS node", "least AS other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.filter("least < node AND degree > 1").isEmpty()


def _contract_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.column_stack([batch["node"], batch["other"]]))
            if sum(map(len, buffer)) > 2 * links_per_task:
                yield _build_star_edges(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(np.concatenate(buffer))

    return edges.mapInArrow(contract_partition, "node long, other long")


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[children], "other": nodes[parent[children]]})

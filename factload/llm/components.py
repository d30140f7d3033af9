"""Distributed connected components for graphs that may not fit on one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from factload.llm.arrays import find_component_roots
from factload.llm.tasks import Batches, checkpoint, checkpoint_and_count, map_batches
from factload.operators.joins import lookup

EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, edges_per_partition: int = 1 << 20
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest ID in its component. Roots get no row.

    ``edges`` has two ID columns, in either order, and may contain duplicates. It is split into
    partitions of about ``edges_per_partition`` rows, each contracted locally. Iterative joins then
    merge components across partitions: each node takes its smallest neighbour as its parent, and
    edges are redirected to their endpoints' parents, which halves long chains. The joins handle
    skew by splitting roots that have many nodes.
    """
    edges, num_edges = checkpoint_and_count(edges)
    num_partitions = max(math.ceil(num_edges / edges_per_partition), 1)
    edges = checkpoint(
        map_batches(edges.repartition(num_partitions), _contract_partition, EDGE_SCHEMA)
    )
    needs_iteration = num_partitions > 1
    while needs_iteration:
        updated_edges, needs_iteration = checkpoint_and_count(
            _propagate_roots(edges), col("changed")
        )
        edges = updated_edges.where(col("node") != col("root")).drop("changed")
    return edges


def _propagate_roots(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    joined = lookup(
        lookup(edges, parents, "node"), parents.toDF("root", "above"), "root"
    )
    is_parent_edge = col("root") == col("parent")
    endpoints = when(is_parent_edge, col("node")).otherwise(col("parent")), coalesce(
        "above", "root"
    )
    return joined.groupBy(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    ).agg(bool_or(~is_parent_edge | col("above").isNotNull()).alias("changed"))


def _contract_partition(batches: Batches) -> Iterator[tuple]:
    if partition := list(batches):
        yield find_component_roots(
            *(ids.to_numpy() for ids in pa.Table.from_batches(partition).columns)
        )

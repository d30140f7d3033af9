"""Resolve parent links to any depth, for hierarchies and chains of mergers.

Links are resolved by pointer doubling: in each iteration, every node replaces its ancestor pointer
with that ancestor's own pointer. A chain of n links takes about log2(n) joins, and there is never
more than one row per node, whereas a transitive closure table would grow quadratically.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    try_sum,
    when,
)

from factload.functions.names import column
from factload.operators.joins import lookup
from factload.scratch import materialize_and_count


@dataclass(frozen=True)
class ParentChains:
    """Nodes with their parent links fully resolved. Build it with ``ParentChains.follow``.

    A root is a node whose parent is null or unknown. Chains may lead into cycles.

    Attributes:
        node_column: The name of the node id column.
        nodes: All node ids, in a ``node`` column.
        shortcuts: Pointer tables. Table k has one row per non-root node: the furthest ancestor
            within 2 ** k links (``top``), the distance to it (``hops``), whether it is known to be
            the root (``done``), and the minimum id on the path before it (``lowest``).
        endless: The number of nodes whose chain leads into a cycle.
    """

    node_column: str
    nodes: DataFrame
    shortcuts: tuple[DataFrame, ...]
    endless: int

    @classmethod
    def follow(cls, df: DataFrame, node_col: str, parent_col: str) -> ParentChains:
        """Resolve the links in ``parent_col``. ``df`` has one row per non-null ``node_col``."""
        nodes = df.select(column(node_col).alias("node"))
        edges = df.select(
            column(node_col).alias("node"),
            column(parent_col).alias("top"),
            lit(1).cast("bigint").alias("hops"),
            lit(False).alias("done"),
            column(node_col).alias("lowest"),
        ).where(col("top").isNotNull())
        initial, pending = materialize_and_count(
            lookup(edges, nodes.toDF("top"), "top", "left_semi")
        )

        # Depths are contiguous, so once an iteration resolves no node, the rest lead into cycles.
        pointer_tables, prev_pending = [initial], None
        while pending and pending != prev_pending:
            prev_pending = pending
            doubled, pending = _double_pointers(pointer_tables[-1])
            pointer_tables.append(doubled)
        return cls(node_col, nodes, tuple(pointer_tables), pending)

    def roots(self) -> DataFrame:
        """Return each node's ``root`` and the ``hops`` to it; both null if it reaches a cycle."""
        is_root = col("done").isNull()
        return self.nodes.join(self.shortcuts[-1], "node", "left").select(
            col("node").alias(self.node_column),
            when(is_root, col("node")).when(col("done"), col("top")).alias("root"),
            when(is_root, 0).when(col("done"), col("hops")).alias("hops"),
        )

    def roll_up(self, df: DataFrame, weight_col: str) -> DataFrame:
        """Return each node with the ``total`` weight of itself and all its descendants.

        ``df`` has at most one row per node. Every node is counted once, even in a cycle.
        """
        weights = df.select(column(self.node_column), column(weight_col)).toDF(
            "node", "total"
        )
        own_weights = self.nodes.join(weights, "node", "left").fillna(0, "total")

        pointers = list(self.shortcuts)
        while 2 ** (len(pointers) - 1) < self.endless:
            pointers.append(_double_pointers(pointers[-1])[0])

        totals = own_weights
        for level, level_pointers in enumerate(pointers[:-1]):
            totals = _propagate_totals(
                totals, level_pointers.where(col("hops") == 2**level)
            )
        if self.endless:
            totals = totals.join(
                _compute_cycle_totals(own_weights, pointers[-1]), "node", "left"
            )
            totals = totals.withColumn("total", coalesce("loop_total", "total"))
        return totals.select(col("node").alias(self.node_column), "total")


def _double_pointers(pointers: DataFrame) -> tuple[DataFrame, int]:
    """Return pointers that span twice as many links, and the number of unresolved nodes."""
    ancestor_pointers = pointers.select(
        col("node").alias("top"),
        struct("top", "hops", "done", "lowest").alias("onward"),
    )
    doubled = lookup(pointers.where(~col("done")), ancestor_pointers, "top").select(
        "node",
        coalesce("onward.top", "top").alias("top"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        coalesce("onward.done", lit(True)).alias("done"),
        least("lowest", "onward.lowest").alias("lowest"),
    )
    return materialize_and_count(
        doubled.unionByName(pointers.where("done")), ~col("done")
    )


def _propagate_totals(totals: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Extend totals over d levels to 2d levels, given each node's ancestor exactly d links up.

    Sums within a cycle are counted repeatedly and may overflow, but they are replaced afterwards.
    """
    self_and_ancestor = explode(array_compact(array("node", "top")))
    return (
        totals.join(ancestors.select("node", "top"), "node", "left")
        .select(self_and_ancestor.alias("node"), "total")
        .groupBy("node")
        .agg(try_sum("total").alias("total"))
    )


def _compute_cycle_totals(own_weights: DataFrame, pointers: DataFrame) -> DataFrame:
    """Return each cycle node with the total weight of its cycle and all chains leading into it.

    The pointers must span more links than there are unresolved nodes. Their ``top`` values are then
    exactly the cycle nodes, each of which has seen the minimum id that identifies its cycle.
    """
    unresolved = pointers.where(~col("done"))
    cycle_nodes = (
        unresolved.join(own_weights, "node")
        .groupBy(col("top").alias("node"))
        .agg(F.sum("total").alias("arriving"))
        .join(unresolved.select("node", "lowest"), "node")
    )
    cycle_totals = cycle_nodes.groupBy("lowest").agg(
        F.sum("arriving").alias("loop_total")
    )
    return lookup(cycle_nodes, cycle_totals, "lowest").select("node", "loop_total")

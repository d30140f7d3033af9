"""Set similarity join candidates using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each set has a MinHash signature, and two sets match at any given position with probability equal
to their Jaccard similarity. Each tree node uses its hash to sample a few signature positions and
partitions its sets by the tokens at those positions. Small nodes are compared pairwise. Large nodes
are split again in several independent ways, so a similar pair is likely to share a child node.

Splitting requires a shuffle only until a node fits in one task, which builds the remaining subtree
locally. Sampling more tokens cannot separate a cluster of near-duplicates, so splitting stops once
it saves few comparisons. A node too large for one task is divided into chunks that share a pivot
set. If every chunk is connected, the whole node is connected and is not split further.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    get,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from factload.errors import SettingsError
from factload.llm.arrays import (
    changes,
    lengths_to_offsets,
    get_row_indices,
    runs,
    mix64,
    find_component_roots,
)
from factload.llm.components import EDGE_SCHEMA
from factload.llm.tasks import Batches, checkpoint, checkpoint_and_count, map_batches
from factload.operators.joins import lookup

SIGNATURE_TOKENS = 128
_TOKENS_PER_STEP = 3
_MINHASH_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


@dataclass(frozen=True)
class ChosenPathSearch:
    """Tree search that finds pairs of the given ``similarity`` with probability >= ``recall``.

    The bound applies to pairs that stay in large nodes at every depth; recall is much higher for
    most pairs. Nodes with at most ``leaf_size`` sets are compared pairwise, and each task processes
    about ``chunk_size`` sets from one node.
    """

    similarity: float = 0.8
    recall: float = 0.999
    leaf_size: int = 256
    chunk_size: int = 8192
    seed: int = 0

    def __post_init__(self):
        if not (0.5 <= self.similarity <= 1 and 0 < self.recall < 1):
            raise SettingsError(
                "The similarity must be from 0.5 to 1, and the recall below 1."
            )
        if not 1 <= self.leaf_size <= self.chunk_size:
            raise SettingsError(
                "A leaf must hold at least one set, and no more than a chunk."
            )

    @property
    def branches(self) -> int:
        """Number of independent splits applied to a large node."""
        return math.ceil(1.2 / self.similarity**_TOKENS_PER_STEP)

    @property
    def trees(self) -> int:
        """Number of independent trees needed to reach the target recall."""
        collision_prob = self.similarity**_TOKENS_PER_STEP
        survival_prob = 1.0
        for _ in range(100):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** self.branches
        return math.ceil(
            math.log(1 - self.recall)
            / math.log(max(1 - collision_prob * survival_prob, 1e-9))
        )

    @property
    def min_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair: five standard deviations below the mean.

        The threshold is capped so that pairs that splitting would replicate rather than separate
        also become candidates, which ensures the search terminates.
        """
        expected = SIGNATURE_TOKENS * self.similarity
        upper_bound = SIGNATURE_TOKENS * (0.8 / self.branches) ** (1 / _TOKENS_PER_STEP)
        return math.floor(
            min(expected - 5 * math.sqrt(expected * (1 - self.similarity)), upper_bound)
        )

    def candidate_links(self, signatures: DataFrame) -> DataFrame:
        """Return edges that connect the IDs of similar sets, directly or transitively.

        ``signatures`` must have ``id`` and ``tokens`` columns. Each tree node emits fewer edges
        than it has sets.
        """
        paths = _assign_child_nodes(signatures, lit(self.seed), self.trees)
        edge_dfs = []
        needs_split = col("path").isNotNull()
        while True:
            results, num_to_split = checkpoint_and_count(
                self._compare(self._chunks(paths, signatures)), needs_split
            )
            edge_dfs.append(results.where(~needs_split).drop("path"))
            if not num_to_split:
                return reduce(DataFrame.union, edge_dfs)
            active_paths = lookup(
                paths, results.select("path").distinct(), "path", "left_semi"
            )
            paths = checkpoint(
                _assign_child_nodes(
                    active_paths.join(signatures, "id"), col("path"), self.branches
                )
            )

    def _chunks(self, paths: DataFrame, signatures: DataFrame) -> DataFrame:
        """Group each node's ``sets`` into task-sized chunks, skipping singleton nodes."""
        nodes = paths.groupBy("path").agg(
            F.count("*").alias("size"),
            min_by("id", xxhash64("path", "id")).alias("shared"),
        )
        num_chunks = ceil(col("size") / self.chunk_size)
        chunk_ids = when(
            col("id") == col("shared"), sequence(lit(0), num_chunks - 1)
        ).otherwise(array(pmod(xxhash64("id", "path"), num_chunks)))
        members = lookup(paths, nodes.where(col("size") > 1), "path", "inner")
        return (
            members.join(signatures, "id")
            .withColumn("chunk", explode(chunk_ids))
            .groupBy("path", "chunk", (num_chunks > 1).alias("large"))
            .agg(collect_list(struct("id", "tokens")).alias("sets"))
        )

    def _compare(self, chunks: DataFrame) -> DataFrame:
        """Return edge rows, plus a ``path`` row for each disconnected chunk of a large node."""

        def compare_batches(batches: Batches):
            for batch in batches:
                sets, sizes = (
                    batch["sets"].flatten(),
                    batch["sets"].value_lengths().to_numpy(),
                )
                ids, starts = (
                    sets.field("id").to_numpy(),
                    lengths_to_offsets(sizes)[:-1],
                )
                tokens = (
                    sets.field("tokens")
                    .flatten()
                    .to_numpy()
                    .reshape(-1, SIGNATURE_TOKENS)
                )
                leaves = [
                    leaf
                    for path, start, size in zip(
                        batch["path"].to_pylist(), starts, sizes
                    )
                    for leaf in self._leaves(
                        tokens, np.arange(start, start + size), [abs(path)]
                    )
                ]
                labels = _cluster_signatures(tokens, leaves, self.min_agreement)
                nodes, roots = find_component_roots(ids, ids[labels])
                yield nodes, roots, [None] * len(nodes)
                disconnected = batch.filter(
                    np.maximum.reduceat(labels, starts) > starts
                )
                paths_to_split = disconnected["path"].filter(disconnected["large"])
                yield [None] * len(paths_to_split), [None] * len(
                    paths_to_split
                ), paths_to_split

        return map_batches(chunks, compare_batches, f"{EDGE_SCHEMA}, path long")

    def _leaves(
        self, tokens: np.ndarray, rows: np.ndarray, path: list[int]
    ) -> Iterator[np.ndarray]:
        """Recursively split the signatures at ``rows``, yielding leaves for pairwise comparison."""
        if len(rows) <= self.leaf_size:
            yield rows
            return
        children, rng = [], np.random.default_rng(path)
        for branch in range(self.branches):
            sampled = tokens[
                rows[:, None], rng.integers(SIGNATURE_TOKENS, size=_TOKENS_PER_STEP)
            ]
            keys = sampled.view(np.uint16) @ (1 << 16 * np.arange(_TOKENS_PER_STEP))
            order = keys.argsort()
            for start, size in zip(*runs(changes(keys[order]))):
                if size > 1:
                    children.append(
                        (
                            rows[order[start : start + size]],
                            [branch, keys[order[start]]],
                        )
                    )
        if 2 * sum(len(child) ** 2 for child, _ in children) > len(rows) ** 2:
            yield rows
            return
        for child, path_suffix in children:
            yield from self._leaves(tokens, child, path + path_suffix)


def compute_minhash_signatures(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute signatures of 16-bit MinHash tokens from a flattened array of non-empty hash sets."""
    hashes32 = elements.astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1]
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in _MINHASH_MULTIPLIERS
        ]
    )
    return mix64(min_hashes.astype(np.uint64)).astype(np.int16)


def _assign_child_nodes(
    signatures: DataFrame, parent_path: Column, num_branches: int
) -> DataFrame:
    """Assign each set to one child node per branch by hashing the tokens that branch samples."""
    exploded = signatures.withColumn(
        "fork", explode(sequence(lit(1), lit(num_branches)))
    )
    branch_seed = xxhash64(parent_path, "fork")
    positions = [xxhash64(branch_seed, lit(i)) for i in range(_TOKENS_PER_STEP)]
    sampled = [
        get("tokens", pmod(pos, SIGNATURE_TOKENS).cast("int")) for pos in positions
    ]
    return exploded.select(xxhash64(branch_seed, *sampled).alias("path"), "id")


def _cluster_signatures(
    tokens: np.ndarray, leaves: list[np.ndarray], min_agreement: int
) -> np.ndarray:
    """Cluster similar signatures within ``leaves``, labelling each with its cluster's lowest index.

    Pairs in a leaf are compared at increasing offsets, skipping those already connected.
    """
    labels = np.arange(len(tokens))
    rows = np.concatenate([labels[:0], *leaves])
    leaf_ids = np.append(get_row_indices(list(map(len, leaves))), -1)
    positions = np.arange(len(rows))
    for offset in count(1):
        positions = positions[leaf_ids[positions] == leaf_ids[positions + offset]]
        if not len(positions):
            return labels
        left = rows[positions]
        right = rows[positions + offset]
        is_disconnected = labels[left] != labels[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        is_similar = (
            np.count_nonzero(tokens[left] == tokens[right], axis=1) >= min_agreement
        )
        if is_similar.any():
            nodes, roots = find_component_roots(
                labels[left[is_similar]], labels[right[is_similar]]
            )
            labels[nodes] = roots
            labels = labels[labels]

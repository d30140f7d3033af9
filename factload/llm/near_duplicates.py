"""Group near-duplicate documents by word shingle similarity and keep one per group.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Chosen-path trees generate candidate edges between similar sets. Their connected components are
   the *candidate clusters* (the ``area`` column). Each true group lies within a single cluster.
3. Edges are verified on the full sets. Texts are shuffled by cluster rather than once per candidate
   pair. A large cluster is split into blocks, and each block is compared with itself, the next
   block and the cluster's most representative text.
4. Most documents left outside the largest group have too many unique shingles to match anything
   (pages built from one template, for example) and are pruned. The rest are compared with every
   block of their potential matches, which is the only step with superlinear cost.

Pairs are never materialized: each comparison emits only enough edges to connect its matches.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from factload.llm.arrays import (
    changes,
    lengths_to_offsets,
    get_row_indices,
    find_component_roots,
)
from factload.llm.blocks import TextBlock, split_text_batches
from factload.llm.chosen_path import (
    SIGNATURE_TOKENS,
    ChosenPathSearch,
    compute_minhash_signatures,
)
from factload.llm.components import EDGE_SCHEMA, connected_components
from factload.llm.documents import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    row_key,
    make_unique_column_name,
)
from factload.llm.tasks import (
    Batches,
    checkpoint,
    checkpoint_and_count,
    checkpoint_result,
    map_batches,
)
from factload.operators.joins import lookup

_SHINGLE_SET_SCHEMA = (
    f"key {ROW_KEY_TYPE}, n_shingles long, digest binary, tokens array<short>"
)
_BLOCK_SHINGLES = 1 << 18
_COLUMN_BATCH_SIZE = 1 << 11


def find_near_duplicate_groups(
    documents: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
    block_documents: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with ASCII
    letters lowercased; a shorter text is a single shingle. Two documents match if their Jaccard
    similarity is at least ``search.similarity``. ``component_id`` is the smallest id in a connected
    component of matches, and that document is kept. Shingles are compared by 64-bit hashes.
    ``block_documents`` limits task size and does not affect the result.

    Rows with null text, no words or a null id never match and are always kept. Long texts are not
    truncated. Duplicate rows get the same result. Different texts that share an id are assigned
    to components independently. Other columns are ignored. Empty input gives empty output.
    """

    def build_result() -> DataFrame:
        groups = _compute_groups(documents, search, shingle_words, block_documents)
        return groups.select("key.doc_id", "n_shingles", "component_id", "kept")

    return checkpoint_result(documents.sparkSession, build_result)


def drop_near_duplicates(
    documents: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
    block_documents: int = 512,
) -> DataFrame:
    """Return one unchanged copy of each row that ``find_near_duplicate_groups`` marks as kept."""

    def find_duplicate_keys() -> DataFrame:
        groups = _compute_groups(documents, search, shingle_words, block_documents)
        return groups.where(~col("kept")).select("key").distinct()

    join_key = make_unique_column_name(documents, "key")
    duplicate_keys = checkpoint_result(
        documents.sparkSession, find_duplicate_keys
    ).toDF(join_key)
    # Match the checkpointed key's exact type so that dropDuplicates can reuse the join's shuffle.
    keyed = documents.withColumn(join_key, row_key().cast(ROW_KEY_TYPE))
    return (
        keyed.join(duplicate_keys, join_key, "left_anti")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, counts = TextBlock.of(texts).lowered().words().shingles(shingle_words)
    sorted_hashes = map(np.sort, np.split(hashes, lengths_to_offsets(counts)[1:-1]))
    return [shingles[changes(shingles)] for shingles in sorted_hashes]


def _compute_groups(
    documents: DataFrame,
    search: ChosenPathSearch,
    shingle_words: int,
    block_documents: int,
) -> DataFrame:
    texts = select_keyed_texts(documents)
    signatures = checkpoint(_build_signatures(texts, shingle_words))
    is_matchable = (col("n_shingles") > 0) & col("key.doc_id").isNotNull()
    first_row = F.min(struct("key", "n_shingles", "tokens")).alias("first")
    deduplicated = signatures.where(is_matchable).groupBy("digest").agg(first_row)
    # Use surrogate ids because doc_id may not be unique. Checkpointing keeps them stable.
    distinct_sets = checkpoint(
        deduplicated.select(
            "digest", "first.*", monotonically_increasing_id().alias("id")
        )
    )
    candidate_clusters = connected_components(
        search.candidate_links(distinct_sets.select("id", "tokens"))
    )
    members = (
        _add_root_rows(candidate_clusters).toDF("id", "area").join(distinct_sets, "id")
    )
    verifier = _CandidateVerifier(search.similarity, shingle_words, block_documents)
    roots = verifier.components(members.drop("digest"), texts).toDF("id", "root")

    with_roots = distinct_sets.join(roots, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    min_doc_ids = with_roots.groupBy("root").agg(F.min("key.doc_id").alias("least"))
    component_by_digest = lookup(with_roots, min_doc_ids, "root").select(
        "digest", "least"
    )
    component_id = when(is_matchable, col("least")).otherwise(col("key.doc_id"))
    return signatures.join(component_by_digest, "digest", "left").select(
        "key",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
    )


def _build_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_signatures(batches: Batches):
        for batch in split_text_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
            sizes = np.fromiter(map(len, shingle_sets), np.int64)
            tokens = compute_minhash_signatures(
                np.concatenate(shingle_sets), sizes[sizes > 0]
            ).ravel()
            offsets = lengths_to_offsets((sizes > 0) * SIGNATURE_TOKENS)
            signatures = pa.ListArray.from_arrays(offsets, tokens)
            yield batch["key"], sizes, list(
                map(xxhash.xxh3_128_digest, shingle_sets)
            ), signatures

    return map_batches(texts, compute_signatures, _SHINGLE_SET_SCHEMA)


def _add_root_rows(components: DataFrame) -> DataFrame:
    return components.union(
        components.select(col("root").alias("node"), "root").distinct()
    )


class _CandidateVerifier:
    """Finds the exact groups in each candidate cluster (``area``), using tiles of bounded size."""

    def __init__(self, similarity: float, shingle_words: int, block_documents: int):
        self._threshold = Fraction(similarity).limit_denominator(10_000)
        self._shingle_words = shingle_words
        self._block_documents = block_documents

    def components(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the connected components of the verified edges between ``members``."""
        block_counts = members.groupBy("area").agg(
            self._blocks_needed().alias("blocks")
        )
        block_id = col("block")
        n_blocks = col("blocks")
        hash_bucket = pmod(xxhash64("key"), n_blocks)
        bucketed = lookup(members, block_counts, "area").withColumn(
            "block", hash_bucket
        )
        members, n_large_cluster_rows = checkpoint_and_count(
            bucketed.join(texts, "key").dropDuplicates(["key"]).drop("key"),
            n_blocks > 3,
        )
        # With at most three blocks, comparing adjacent blocks in a ring covers all pairs.
        ring_tile_ids = array_distinct(array(block_id, pmod(block_id + 1, n_blocks)))
        tiled = self._in_tiles(members, ring_tile_ids)
        large_clusters = members.where(n_blocks > 3)
        if not n_large_cluster_rows:
            return connected_components(self._links(tiled))
        representatives = lookup(
            large_clusters.select("area", "block").distinct(),
            self._most_typical(large_clusters),
            "area",
        )
        components = connected_components(self._links(tiled.union(representatives)))
        unresolved_ids, count = checkpoint_and_count(
            self._outside_largest(large_clusters, components)
        )
        if not count:
            return components
        size_bounds = checkpoint(self._reaches(large_clusters))
        queries, count = checkpoint_and_count(
            _filter_candidate_sets(size_bounds.join(unresolved_ids, "id"), size_bounds)
        )
        if not count:
            return components
        cross_tiles = self._meetings(
            checkpoint(_filter_candidate_sets(size_bounds, queries)),
            queries,
            large_clusters,
        )
        return connected_components(components.union(self._links(cross_tiles)))

    def _blocks_needed(self) -> Column:
        blocks_by_doc_count = F.count("*") / self._block_documents
        n_blocks = greatest(blocks_by_doc_count, F.sum("n_shingles") / _BLOCK_SHINGLES)
        return least(ceil(n_blocks), F.count("*"))

    def _reaches(self, members: DataFrame) -> DataFrame:
        """Compute ``reach``, an upper bound on the size of any set that each set could match.

        Shingles unique to one set in a cluster cannot be in an intersection, so they lower the bound.
        """

        def count_shingles(batches: Batches):
            for batch in split_text_batches(batches):
                shingle_sets = compute_shingle_sets(batch["text"], self._shingle_words)
                row_indices = get_row_indices(
                    np.fromiter(map(len, shingle_sets), np.int64)
                )
                cluster_shingles = (
                    np.concatenate(shingle_sets).view(np.int64)
                    ^ batch["area"].to_numpy()[row_indices]
                )
                shingles, first_indices, counts = np.unique(
                    cluster_shingles, return_index=True, return_counts=True
                )
                yield shingles, batch["id"].take(row_indices[first_indices]), counts

        texts = members.select("area", "id", "text")
        shingle_counts = map_batches(
            texts, count_shingles, "shingle long, id long, holders long"
        ).groupBy("shingle")
        shingle_counts = shingle_counts.agg(
            F.sum("holders").alias("holders"), F.min("id").alias("id")
        )
        unique_counts = shingle_counts.where(col("holders") == 1).groupBy("id").count()
        numerator, denominator = self._threshold.as_integer_ratio()
        max_combined_size = expr(
            f"(n_shingles - coalesce(count, 0)) * {numerator + denominator} div {numerator}"
        )
        max_match_size = (max_combined_size - col("n_shingles")).alias("reach")
        return members.join(unique_counts, "id", "left").select(
            "area", "id", "n_shingles", max_match_size
        )

    def _meetings(
        self, candidates: DataFrame, queries: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Build a tile for every pair of ``candidates`` and ``queries`` blocks within a cluster."""
        grid = candidates.groupBy("area").agg(self._blocks_needed().alias("height"))
        grid = grid.join(
            queries.groupBy("area").agg(self._blocks_needed().alias("width")), "area"
        )
        height, width = col("height"), col("width")
        row, column = (pmod(xxhash64("id"), n_blocks) for n_blocks in (height, width))

        def replicate_to_tiles(side: DataFrame, tile_ids: Column) -> DataFrame:
            joined = lookup(side, grid, "area", "inner").join(
                members.select("id", "text"), "id"
            )
            return self._in_tiles(joined, tile_ids)

        row_tile_ids = sequence(row * width, (row + 1) * width - 1)
        column_tile_ids = sequence(column, height * width - 1, width)
        return replicate_to_tiles(candidates, row_tile_ids).union(
            replicate_to_tiles(queries, column_tile_ids)
        )

    @staticmethod
    def _most_typical(members: DataFrame) -> DataFrame:
        """Select each cluster's text closest to the majority signature (the original, if present)."""

        def select_representative(block: pa.Table) -> pa.Table:
            tokens = np.stack(block["tokens"].to_numpy())
            # If a signature position has a majority token in the block, it is also the median.
            agreement = (tokens == np.sort(tokens, axis=0)[len(tokens) // 2]).sum(
                axis=1
            )
            scored = block.select(["area", "id"]).append_column(
                "agreement", [agreement]
            )
            return scored.slice(agreement.argmax(), 1)

        blocks = members.select("area", "block", "id", "tokens").groupBy(
            "area", "block"
        )
        best_per_block = blocks.applyInArrow(
            select_representative, "area long, id long, agreement long"
        )
        representative_ids = (
            best_per_block.groupBy("area")
            .agg(max_by("id", "agreement").alias("id"))
            .select("id")
        )
        return members.join(representative_ids, "id").select("area", "id", "text")

    @staticmethod
    def _outside_largest(members: DataFrame, components: DataFrame) -> DataFrame:
        with_roots = members.join(components.toDF("id", "root"), "id", "left")
        with_roots = with_roots.select(
            "area", "id", coalesce("root", "id").alias("root")
        )
        component_sizes = with_roots.groupBy("area", "root").count()
        largest = component_sizes.groupBy("area").agg(
            F.max(struct("count", "root"))["root"].alias("root")
        )
        return lookup(with_roots, largest.drop("area"), "root", "left_anti").select(
            "id"
        )

    @staticmethod
    def _in_tiles(members: DataFrame, tile_ids: Column) -> DataFrame:
        return members.select("area", explode(tile_ids).alias("tile"), "id", "text")

    def _links(self, tiled: DataFrame) -> DataFrame:
        def find_edges(batches: Batches):
            for batch in batches:
                edges = [self._links_in_tile(tile.values) for tile in batch["members"]]
                yield [np.concatenate(endpoints) for endpoints in zip(*edges)]

        member_list = collect_list(struct("id", "text")).alias("members")
        tiles = tiled.groupBy("area", "tile").agg(member_list)
        return map_batches(tiles.select("members"), find_edges, EDGE_SCHEMA)

    def _links_in_tile(self, members: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        shingle_sets = compute_shingle_sets(members.field("text"), self._shingle_words)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        intersection_sizes = _compute_intersection_sizes(
            np.concatenate(shingle_sets), sizes
        )
        union_sizes = sizes[:, None] + sizes - intersection_sizes
        is_match = (
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
        ids = members.field("id").to_numpy()
        return find_component_roots(
            *(ids[indices] for indices in np.triu(is_match, 1).nonzero())
        )


def _filter_candidate_sets(sets: DataFrame, other_sets: DataFrame) -> DataFrame:
    """Keep ``sets`` that satisfy mutual size bounds with one of ``other_sets`` in their cluster."""
    # Aggregate to one bound per set size, regardless of how many sets the cluster has.
    max_bounds = other_sets.groupBy("area", "n_shingles").agg(
        F.max("reach").alias("reach")
    )
    bounds_list = collect_list(struct("n_shingles", "reach")).alias("offers")

    def is_size_compatible(other: Column) -> Column:
        return (other["n_shingles"] <= col("reach")) & (
            col("n_shingles") <= other["reach"]
        )

    with_bounds = lookup(
        sets, max_bounds.groupBy("area").agg(bounds_list), "area", "inner"
    )
    return with_bounds.where(exists("offers", is_size_compatible)).drop("offers")


def _compute_intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of distinct sets via incidence matrix products."""
    order = elements.argsort()
    is_run_start = changes(elements[order])
    # Skip elements that occur in only one set, since they contribute to no intersection.
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = get_row_indices(sizes)[order][is_shared]
    columns = is_run_start[is_shared].cumsum() - 1
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    batch_starts = np.flatnonzero(changes(columns // _COLUMN_BATCH_SIZE))
    for start, end in zip(batch_starts, [*batch_starts[1:], len(columns)]):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes

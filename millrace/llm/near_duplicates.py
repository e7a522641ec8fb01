"""Near-duplicate detection by min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity").

The probability that two sets have the same minimum under a random permutation equals their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of permutations needed
for a signature and, because the two are negatively correlated, slightly reduces variance.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no work.
2. Bucket nodes by signature band (LSH). Buckets with the same minimum node form that node's *star*;
   every candidate pair belongs to at least one star.
3. Partition each star into blocks of bounded size. Each task compares the full shingle sets in a
   block and emits only a spanning forest of the edges rather than all matching pairs.
4. If a multi-block star still has several components, compare the members outside its largest
   component with all its members, one *tile* (pair of blocks) at a time. This covers every
   candidate pair while keeping the cost of a near-duplicate cluster linear in its size.
5. Pages that share a template, or several large clusters, can produce an oversized star without
   matching each other. For these stars, first count the shingles each member shares with other
   components. This bounds its similarity to all of them and prunes comparisons that cannot match.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.batches import apply_to_texts, sanitize_text
from millrace.llm.components import connected_components, relabel_components
from millrace.llm.frames import (
    GROUP_SIZE_COLUMN,
    group_size_agg,
    salted_join,
    sift,
    unique_column_name,
)
from millrace.llm.words import Words
from millrace.workspace import materialize

# Bytes of text per unit of block capacity ("place"). Weighting by size bounds memory per block.
_BYTES_PER_PLACE = 2**14
_MATRIX_CELLS = 2**22
# Replicating a text to this many tiles costs about as much as counting its shingles.
_OVERSIZED_STAR_BLOCKS = 4
# Sentinel "party" value for members that cannot match each other. Never a valid node ID.
_DISSIMILAR = -1


@dataclass(frozen=True)
class MinMaxHashConfig:
    """Settings for shingling, LSH candidate generation and the Jaccard similarity threshold.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** band_rows) ** bands``:
    by default 5e-6 at 0.8 and 7e-14 at 0.9. ``block_size`` only affects how work is partitioned.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    block_size: int = 256

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows, self.block_size) < 1:
            raise ValueError("sizes and counts must be positive")
        if self.bands % 2 or not 0 < self.threshold <= 1:
            raise ValueError(
                "bands must be even, and the threshold above 0 and at most 1"
            )

    def reaches(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection * ratio.denominator >= union * ratio.numerator

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and their row offsets."""
        words = Words.split(pc.ascii_lower(texts))
        width, counts = self.shingle_words, words.counts
        # Zero-pad each text so that one shorter than the shingle width still yields one shingle.
        starts = arrays.counts_to_offsets(counts + width)
        padded = np.zeros(starts[-1], np.uint64)
        padded[arrays.concat_ranges(starts[:-1], counts)] = words.hashes()
        n_shingles = np.maximum(counts - width + 1, counts > 0)
        hashes = arrays.rolling_hashes(padded, width)[
            arrays.concat_ranges(starts[:-1], n_shingles)
        ]
        return arrays.row_distinct(hashes, arrays.counts_to_offsets(n_shingles))[:2]

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each set's signature: the per-permutation minima followed by the maxima."""
        n_permutations = self.bands * self.band_rows // 2
        factors = arrays.mix64(np.arange(1, n_permutations + 1)).astype(
            np.uint32
        ) | np.uint32(1)
        non_empty = np.flatnonzero(np.diff(bounds))
        values = shingles.astype(np.uint32)
        starts = bounds[non_empty]
        signatures = np.zeros((len(bounds) - 1, 2 * n_permutations), np.uint32)
        permuted = np.empty_like(values)
        for i, factor in enumerate(factors):
            np.multiply(values, factor, out=permuted)
            signatures[non_empty, i] = np.minimum.reduceat(permuted, starts)
            signatures[non_empty, n_permutations + i] = np.maximum.reduceat(
                permuted, starts
            )
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band. A permutation's min and max never share a band."""
        banded = signatures.reshape(len(signatures), self.bands, self.band_rows)
        keys = arrays.mix64(np.arange(1, self.bands + 1))
        for row in range(self.band_rows):
            keys = arrays.mix64(keys ^ banded[:, :, row])
        return keys


def group_near_duplicates(
    documents: DataFrame, config: MinMaxHashConfig = MinMaxHashConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id, text_hash, n_shingles, component_id, kept`` for each input row.

    Each text is ASCII-lowercased, split on whitespace and converted to a set of word shingles; a
    text shorter than the shingle width yields one shingle. Two documents share an edge if the exact
    Jaccard similarity of their sets meets the threshold. ``component_id`` is the minimum ``doc_id``
    in the connected component, and that document is marked as ``kept``.

    Null and blank texts have an empty set and no edges. Rows with a null ``doc_id`` have no edges
    or component and are kept. Duplicate input rows produce duplicate output rows, and rows with the
    same ID but different text are distinguished by ``text_hash``, the ``xxhash64`` of the text.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    sketches = materialize(_compute_sketches(documents, config))
    eligible = sketches.filter(F.col("digest").isNotNull())
    unique_sets = eligible.groupBy("digest").agg(
        F.min(F.struct("size", "doc_id", "text_hash")).alias("shortest"),
        F.min("doc_id").alias("doc_id"),
        F.first("buckets").alias("buckets"),
        group_size_agg(),
    )
    unique_sets = materialize(
        unique_sets.withColumn("node", F.monotonically_increasing_id())
    )

    members = materialize(
        _with_block_counts(
            materialize(_build_candidate_stars(unique_sets, config)), config
        )
    )
    components = _find_components(
        members, materialize(_member_texts(documents, unique_sets, members)), config
    )

    component_ids = materialize(_component_ids(unique_sets, components))
    labelled = salted_join(eligible, component_ids, ["digest"], ["doc_id"])
    ineligible = sketches.filter(F.col("digest").isNull()).withColumn(
        "component_id", F.col("doc_id")
    )
    grouped = labelled.unionByName(ineligible).select(
        "doc_id", "text_hash", "n_shingles", "component_id"
    )
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, config: MinMaxHashConfig = MinMaxHashConfig()
) -> DataFrame:
    """Keep one row per :func:`group_near_duplicates` cluster, preserving all columns.

    Rows with the same ID and text are deduplicated. Rows known to be kept bypass the shuffle.
    """
    hash_col = unique_column_name(documents, "text_hash")
    keys = ["doc_id", hash_col]
    grouped = group_near_duplicates(documents, config).withColumnRenamed(
        "text_hash", hash_col
    )
    key_counts = grouped.groupBy(*keys, "kept").count()
    duplicates = materialize(key_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    candidates, passthrough = sift(documents, duplicates, ["doc_id"])
    deduplicated = candidates.withColumn(hash_col, F.xxhash64("text")).dropDuplicates(
        keys
    )
    retained = deduplicated.join(
        duplicates.filter(~F.col("kept")).select(keys), keys, "left_anti"
    )
    return passthrough.unionByName(retained.drop(hash_col))


def _compute_sketches(documents: DataFrame, config: MinMaxHashConfig) -> DataFrame:
    """Compute each row's shingle count, set digest and LSH buckets.

    The digest is null for rows that cannot match: those with a null ID or no shingles.
    """

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, bounds = config.shingle_sets(texts)
        buckets = config.buckets(config.signatures(shingles, bounds))
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(bounds)
        ]
        return arrays.struct_array(
            n_shingles=np.diff(bounds),
            digest=pa.array(digests),
            buckets=arrays.list_array(
                np.arange(len(bounds)) * config.bands, buckets.ravel()
            ),
        )

    sketch_col = apply_to_texts(
        sketch_batch, "n_shingles long, digest binary, buckets array<long>", "text"
    )
    metadata_cols = F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias(
        "size"
    )
    sketches = documents.select(
        "doc_id", *metadata_cols, sketch_col.alias("set")
    ).select("*", "set.*")
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return sketches.drop("set").withColumn(
        "digest", F.when(is_eligible, F.col("digest"))
    )


def _build_candidate_stars(
    unique_sets: DataFrame, config: MinMaxHashConfig
) -> DataFrame:
    """Return distinct ``(star, node, places)`` rows, keying each shared bucket by its min node."""
    weight = F.least(
        F.ceil(F.col("shortest.size") / _BYTES_PER_PLACE), F.lit(config.block_size)
    )
    members = unique_sets.select(
        "node", weight.alias("places"), F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("star"), group_size_agg()
    )
    shared_buckets = materialize(buckets.filter(F.col(GROUP_SIZE_COLUMN) > 1))
    return (
        salted_join(members, shared_buckets, ["bucket"], ["node"])
        .drop("bucket")
        .distinct()
    )


def _with_block_counts(stars: DataFrame, config: MinMaxHashConfig) -> DataFrame:
    """Add each star's block count as ``blocks`` and initialize ``component`` to the node ID."""
    n_blocks = F.ceil(F.sum("places") / config.block_size).alias("blocks")
    star_sizes = materialize(stars.groupBy("star").agg(n_blocks, group_size_agg()))
    return salted_join(stars, star_sizes, ["star"], ["node"]).withColumn(
        "component", F.col("node")
    )


def _member_texts(
    documents: DataFrame, unique_sets: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``(node, stars, text)`` for each node that belongs to a star.

    Rows carry the text because it is half the size of its shingle set. Each node lists its stars
    (at most one per band), so its text can be replicated to their blocks without a join.
    """
    join_keys = ["doc_id", "text_hash"]
    stars = members.groupBy("node").agg(
        F.collect_list(F.struct("star", "blocks")).alias("stars")
    )
    representatives = materialize(
        unique_sets.join(stars, "node").select("node", "stars", "shortest.*")
    )
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    candidates, _ = sift(texts, representatives, ["doc_id"])
    matched = candidates.dropDuplicates(join_keys).join(representatives, join_keys)
    return matched.select("node", "stars", sanitize_text("text").alias("text"))


def _with_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Join texts to ``rows`` on ``node``, prefiltering to avoid shuffling unused texts."""
    candidates, _ = sift(texts.select("node", "text"), rows, ["node"])
    return rows.join(candidates, "node")


def _find_components(
    members: DataFrame, texts: DataFrame, config: MinMaxHashConfig
) -> DataFrame:
    """Return ``(node, component)`` for each node that belongs to a star."""

    def merge_components(tiles: DataFrame) -> DataFrame:
        grouped = tiles.select("star", "tile", "component", "text").groupBy(
            "star", "tile"
        )
        edges = grouped.applyInArrow(
            lambda tile: _links(tile, config), "a long, b long"
        )
        return connected_components(edges)

    # Replicate a star's centre to all its blocks to connect near-duplicates across blocks.
    block_ids = F.when(
        F.col("node") == F.col("star"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    block_ids = block_ids.otherwise(F.array(_assign_block("blocks")))
    singletons = texts.withColumn("component", F.col("node"))
    star_members = singletons.select("node", "component", "text", F.inline("stars"))
    block_components = merge_components(
        star_members.withColumn("tile", F.explode(block_ids))
    )
    components = relabel_components(
        singletons.select("node", "component"), block_components
    )
    multi_block = members.filter("blocks > 1")
    if multi_block.isEmpty():
        return components
    multi_block = materialize(relabel_components(multi_block, block_components))
    multi_block = multi_block.withColumn("party", F.col("component"))
    layouts = _plan_block_layouts(multi_block, config.block_size)
    oversized_stars = layouts.filter(F.col("loose_blocks") > _OVERSIZED_STAR_BLOCKS)
    if not oversized_stars.isEmpty():
        multi_block = materialize(
            _prune_candidates(multi_block, oversized_stars, texts, config)
        )
        layouts = _plan_block_layouts(multi_block, config.block_size)
    tiles = materialize(_open_tiles(multi_block, layouts))
    return relabel_components(components, merge_components(_with_texts(tiles, texts)))


def _plan_block_layouts(members: DataFrame, block_size: int) -> DataFrame:
    """Compute ``core``, ``core_blocks`` and ``loose_blocks`` for stars with pairs left to compare.

    A ``party`` is a group of members that need no comparison with each other. The largest party is
    the star's core, and ``loose_blocks`` is the number of blocks needed for all non-core members.
    """
    party_sizes = members.groupBy("star", "party").agg(
        F.sum("places").alias("places"), group_size_agg()
    )
    layouts = party_sizes.groupBy("star").agg(
        F.max(F.struct("places", "party"))["party"].alias("core"),
        F.ceil(F.max("places") / block_size).alias("core_blocks"),
        F.ceil((F.sum("places") - F.max("places")) / block_size).alias("loose_blocks"),
        F.sum(GROUP_SIZE_COLUMN).alias(GROUP_SIZE_COLUMN),
    )
    return materialize(layouts.filter("loose_blocks > 0"))


def _prune_candidates(
    members: DataFrame,
    oversized_stars: DataFrame,
    texts: DataFrame,
    config: MinMaxHashConfig,
) -> DataFrame:
    """Drop members of oversized stars that cannot match a node in any other component.

    A set's intersection with a set from another component is at most ``shared``, and their union is
    at least ``size``. If the other set is no smaller, the union is at least ``2 * size - shared``.
    Sets that fail only the second bound can only match smaller sets that pass it, so those outside
    the core are assigned to the ``_DISSIMILAR`` party.
    """
    cores = oversized_stars.select("star", "core", GROUP_SIZE_COLUMN)
    with_core = materialize(salted_join(members, cores, ["star"], ["node"], "left"))
    in_oversized_star = F.col("core").isNotNull()
    nodes = _with_texts(
        with_core.filter(in_oversized_star).select("node", "component").distinct(),
        texts,
    )
    shared, size = F.col("shared"), F.col("size")
    is_dissimilar = (F.col("party") != F.col("core")) & ~config.reaches(
        shared, 2 * size - shared
    )
    return (
        with_core.join(_count_shared_shingles(nodes, config), "node", "left")
        .filter(~in_oversized_star | config.reaches(shared, size))
        .withColumn(
            "party", F.when(is_dissimilar, _DISSIMILAR).otherwise(F.col("party"))
        )
        .select(members.columns)
    )


def _count_shared_shingles(nodes: DataFrame, config: MinMaxHashConfig) -> DataFrame:
    """Count each node's shingles that also occur in another component.

    Returns ``(node, size, shared)``, omitting nodes with no shared shingles.
    """

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingles, bounds = config.shingle_sets(texts)
        return arrays.list_array(bounds, shingles)

    shingles = apply_to_texts(shingle_batch, "array<long>", "text").alias("shingles")
    shingle_sets = nodes.select("node", "component", shingles).withColumn(
        "size", F.size("shingles")
    )
    node_cols = "node", "component", F.col("size").cast("long")
    exploded = materialize(shingle_sets).select(
        *node_cols, F.explode("shingles").alias("shingle")
    )
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    shared = materialize(
        exploded.groupBy("shingle").agg(is_shared, group_size_agg()).filter("is_shared")
    )
    per_node = salted_join(exploded, shared, ["shingle"], ["node"]).groupBy(
        "node", "size"
    )
    return per_node.agg(F.count("*").alias("shared"))


def _open_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Assign each star's members to tiles (block pairs) that cover all remaining comparisons.

    Non-core members occupy the first ``loose_blocks`` blocks. Each tile pairs a non-core block with
    any block; two core blocks are never paired.
    """
    in_core = F.col("party") == F.col("core")
    n_non_core_blocks = F.col("loose_blocks")
    block_id = F.when(in_core, n_non_core_blocks + _assign_block("core_blocks"))
    block_id = block_id.otherwise(_assign_block("loose_blocks"))
    n_tiles = F.when(in_core, n_non_core_blocks).otherwise(
        n_non_core_blocks + F.col("core_blocks")
    )
    return (
        salted_join(members, layouts, ["star"], ["node"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumn("tile", F.array_sort(F.array(block_id, "partner")))
        .select("star", "tile", "node", "component")
    )


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("star", "node"), F.col(block_count_col))


def _links(tile: pa.Table, config: MinMaxHashConfig) -> pa.Table:
    """Return edges from the minimum component ID of each cluster in a tile to its other IDs."""
    shingles, bounds = config.shingle_sets(tile["text"].combine_chunks())
    components = tile["component"].to_numpy()
    sizes = np.diff(bounds)
    intersections = _intersection_sizes(shingles, bounds)
    adjacency = config.reaches(intersections, sizes[:, None] + sizes - intersections)
    adjacency |= components[:, None] == components
    roots, prev_roots = components, None
    while not np.array_equal(roots, prev_roots):
        roots, prev_roots = np.where(adjacency, roots, roots.max()).min(axis=1), roots
    changed = roots != components
    return pa.table({"a": roots[changed], "b": components[changed]})


def _intersection_sizes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only off-diagonal entries are valid, because shingles unique to one set are skipped.
    """
    n_sets = len(bounds) - 1
    codes = pc.dictionary_encode(shingles).indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    mask = is_shared[codes]
    rows = arrays.offsets_to_row_indices(bounds)[mask]
    columns = (np.cumsum(is_shared) - 1)[codes[mask]]
    n_shared = int(is_shared.sum())
    chunk_size = max(_MATRIX_CELLS // n_sets, 1)
    intersections = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((n_sets, min(chunk_size, n_shared - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _component_ids(unique_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Map each digest to the minimum ``doc_id`` in its component."""
    nodes = unique_sets.select(
        "node", "digest", "doc_id", F.col(GROUP_SIZE_COLUMN).alias("copies")
    )
    nodes = nodes.join(components, "node", "left")
    nodes = materialize(nodes.withColumn("component", F.coalesce("component", "node")))
    min_doc_ids = nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), group_size_agg()
    )
    labelled = salted_join(nodes, materialize(min_doc_ids), ["component"], ["node"])
    return labelled.select(
        "digest", "component_id", F.col("copies").alias(GROUP_SIZE_COLUMN)
    )

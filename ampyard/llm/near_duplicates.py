"""Near-duplicate detection with BagMinHash signatures, LSH banding and exact weighted Jaccard verification.

Exact duplicates are collapsed into one node. The members of each LSH bucket are first compared with a single
pivot, which resolves a group of near duplicates of any size in linear time. If a bucket still contains several
classes, the members that overlap enough with other classes to possibly match are compared pairwise, in tiles
of bounded size. Tasks emit only the edges that merge two classes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    when,
)

from ampyard.llm.arrays import blocks, to_list_array, mix64, text_bytes
from ampyard.llm.bag_minhash import build_shingle_bags, compute_signatures
from ampyard.llm.components import connected_components
from ampyard.llm.corpus import (
    ROW_KEY_TYPE,
    to_keyed_rows,
    aggregate_for_skew_join,
    row_key,
    shard_id,
    num_shards,
    checkpoint_to_table,
    valid_text,
)
from ampyard.session import Scratch

_SKETCH_BYTES = 1 << 20
# Approximate fixed cost of processing a text of any length, expressed in bytes.
_TEXT_OVERHEAD = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the LSH false negative rate is 1 in 20,000 for a pair at the threshold and 1 in two
    million at 0.85. `tile_bytes` limits how much text a task compares at once and does not affect the result.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    bands: int = 25
    rows_per_band: int = 5
    tile_bytes: int = 1 << 20


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `key`, the `digest` and `size` of its text, and one LSH bucket per band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(
            batches, _SKETCH_BYTES, lambda batch: text_bytes(batch) + _TEXT_OVERHEAD
        ):
            bags = build_shingle_bags(block["text"], config.words_per_shingle)
            signatures = compute_signatures(bags, config.bands * config.rows_per_band)
            buckets = np.zeros(len(signatures) * config.bands, np.uint64)
            for band_row in signatures.reshape(-1, config.rows_per_band).T:
                buckets = mix64(buckets ^ band_row)
            encoded_texts = block["text"].cast(pa.binary()).to_pylist()
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "digest": [
                        hashlib.sha256(text).digest()[:16] for text in encoded_texts
                    ],
                    "size": pc.add(
                        pc.binary_length(block["text"]).cast(pa.int64()), _TEXT_OVERHEAD
                    ),
                    "buckets": to_list_array(
                        buckets.view(np.int64),
                        np.arange(len(signatures) + 1) * config.bands,
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        f"key {ROW_KEY_TYPE}, digest binary, size long, buckets array<long>",
    )


def _find_edges_in_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compute the exact similarity of each probe to all other texts and return one edge per class merge."""
    nodes, classes, is_probe = (
        tile[name].to_numpy().copy() for name in ("node", "class", "probing")
    )
    bags = build_shingle_bags(tile["text"].combine_chunks(), config.words_per_shingle)
    totals = np.bincount(bags.owner, bags.weight)
    _, shingle_ids, doc_freq = np.unique(
        bags.element, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    doc_indices = bags.owner[is_shared]
    shingle_ids = shingle_ids[is_shared]
    weights = bags.weight[is_shared]
    offsets = np.searchsorted(doc_indices, np.arange(len(nodes) + 1))
    edges = []
    for probe in np.flatnonzero(is_probe):
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights = np.zeros(len(doc_freq), np.int64)
        probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
        intersection = np.bincount(
            doc_indices, np.minimum(probe_weights[shingle_ids], weights), len(nodes)
        )
        is_similar = (
            intersection / (totals + totals[probe] - intersection) >= config.threshold
        )
        for neighbour in np.flatnonzero(is_similar & (classes != classes[probe])):
            if classes[neighbour] != classes[probe]:
                edges.append((classes[probe], classes[neighbour]))
                classes[classes == classes[neighbour]] = classes[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])


def _verify_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify all pairs in a `group` with at least one `probing` member and return edges between classes.

    Each group is split into a grid of tiles, with probes sharded across rows and all members across columns.
    """

    def count_shards(sizes: Column) -> Column:
        return least(num_shards(F.sum(sizes), config.tile_bytes), count(sizes)).cast(
            "int"
        )

    def make_tile_key(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    is_probe, size = col("probing"), col("size")
    grid_shape = count_shards(when(is_probe, size)).alias("rows"), count_shards(
        size
    ).alias("columns")
    members = members.join(
        aggregate_for_skew_join(members, "group", *grid_shape).filter("rows > 0"),
        "group",
    )
    row_shard = shard_id("node", "rows")
    column_shard = shard_id("node", "columns")
    column_tiles = transform(
        sequence(lit(0), col("rows") - 1), lambda row: make_tile_key(row, column_shard)
    )
    row_tiles = transform(
        sequence(lit(0), col("columns") - 1),
        lambda column: make_tile_key(row_shard, column),
    )
    tiles = members.select(
        "*",
        inline(
            when(is_probe, array_union(column_tiles, row_tiles)).otherwise(column_tiles)
        ),
    )
    is_tile_probe = (is_probe & (col("row") == row_shard)).alias("probing")
    tiles = tiles.select("group", "row", "column", "node", "class", is_tile_probe)
    by_tile = tiles.join(texts, "node").groupBy("group", "row", "column")
    return by_tile.applyInArrow(
        lambda tile: _find_edges_in_tile(tile, config), "node long, root long"
    )


def _build_pivot_groups(members: DataFrame) -> DataFrame:
    """Build one group per pivot from the members of all its buckets, with the pivot as the only probe."""
    return members.select(
        col("pivot").alias("group"),
        "node",
        "size",
        col("node").alias("class"),
        (col("node") == col("pivot")).alias("probing"),
    ).distinct()


def _find_multi_class_groups(members: DataFrame) -> DataFrame:
    """Return the members of multi-class groups, marking those outside the group's largest class as probes."""
    class_counts = members.groupBy("group", "class").count()
    largest_class = F.max(struct("count", "class"))["class"].alias("largest")
    multi_class_groups = aggregate_for_skew_join(
        class_counts, "group", count("*").alias("classes"), largest_class
    ).filter("classes > 1")
    is_probe = (col("class") != col("largest")).alias("probing")
    return members.join(multi_class_groups, "group").select(
        "group", "node", "size", "class", is_probe
    )


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the nodes whose weighted fraction of shingles shared with other classes meets the threshold.

    Only these nodes can match another class. Pruning the rest avoids a quadratic number of comparisons
    between texts that only have a passage in common.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _SKETCH_BYTES):
            doc_indices, shingle_hashes, weights = build_shingle_bags(
                block["text"], config.words_per_shingle
            )
            weight_fractions = (
                weights / np.bincount(doc_indices, weights)[doc_indices]
            ).astype(np.float32)
            rows = block.select(["node", "class"]).take(doc_indices)
            rows = rows.append_column(
                "element", pa.array(shingle_hashes.view(np.int64))
            )
            yield rows.append_column("share", pa.array(weight_fractions))

    nodes = members.select("node", "class").distinct().join(texts, "node")
    shingles = checkpoint_to_table(
        nodes.mapInArrow(
            explode_shingles, "node long, class long, element long, share float"
        ),
        scratch,
    )
    shared_shingles = aggregate_for_skew_join(
        shingles, "element", (F.min("class") < F.max("class")).alias("common")
    ).filter("common")
    overlap = (
        shingles.join(shared_shingles, "element")
        .groupBy("node")
        .agg(F.sum("share").alias("share"))
    )
    return overlap.filter(col("share") >= config.threshold - 1e-6).select("node")


def _find_class_roots(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Map each non-root `node` to the `root` of its duplicate class."""
    members = nodes.select("node", "size", explode("buckets").alias("group"))
    pivots = aggregate_for_skew_join(
        members, "group", F.min("node").alias("pivot"), count("*").alias("members")
    )
    members = checkpoint_to_table(
        members.join(pivots.filter("members > 1"), "group"), scratch
    )
    candidates = nodes.select("node", "key").join(
        members.select("node").distinct(), "node"
    )
    texts = checkpoint_to_table(
        texts.join(candidates, "key").select("node", "text").distinct(), scratch
    )
    roots = connected_components(
        _verify_candidates(_build_pivot_groups(members), texts, config), scratch
    )

    unresolved = members.filter("members > 2 and node != pivot").join(
        roots, "node", "left"
    )
    unresolved = checkpoint_to_table(
        _find_multi_class_groups(
            unresolved.withColumn("class", coalesce("root", "node"))
        ),
        scratch,
    )
    if not unresolved.isEmpty():
        unresolved = checkpoint_to_table(
            unresolved.join(
                _filter_by_shingle_overlap(unresolved, texts, config, scratch), "node"
            ),
            scratch,
        )
    if unresolved.isEmpty():
        return roots
    return connected_components(
        roots.unionByName(_verify_candidates(unresolved, texts, config)), scratch
    )


def _assign_duplicate_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `key`, the key of its class's canonical row (`keeper`), and the `class_size`."""
    texts = docs.select(row_key(), valid_text().alias("text"))
    sort_key = struct(col("key.doc_id").isNull().alias("nameless"), "key")
    with Scratch(docs.sparkSession) as scratch:
        sketches = checkpoint_to_table(_compute_sketches(texts, config), scratch)
        nodes = sketches.groupBy("digest", "size", "buckets").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
        nodes = checkpoint_to_table(
            nodes.select("*", "first.key", monotonically_increasing_id().alias("node")),
            scratch,
        )
        assignments = nodes.join(
            _find_class_roots(nodes, texts, config, scratch), "node", "left"
        )
        assignments = assignments.select(
            "digest", "first", "copies", coalesce("root", "node").alias("class")
        )
        classes = aggregate_for_skew_join(
            assignments,
            "class",
            F.min("first")["key"].alias("keeper"),
            F.sum("copies").alias("class_size"),
        )
        classes_by_digest = assignments.join(classes, "class")
        return checkpoint_to_table(
            sketches.join(classes_by_digest, "digest").select(
                "key", "keeper", "class_size"
            )
        )


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest id in its class) and `class_size` for every document.

    Two documents match if the weighted Jaccard similarity of their shingle counts (lowercased, split on
    whitespace) meets the threshold, and a class is a connected component of the match graph. A text shorter
    than one shingle only matches texts with the same words; null and blank texts form one class. Long texts
    are not truncated. The output has one row per input row, including rows with null or duplicate ids. Other
    columns are ignored.
    """
    return _assign_duplicate_classes(docs, config).select(
        "key.doc_id", col("keeper.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each class of `near_duplicate_classes`, preserving all columns."""
    canonical_keys = (
        _assign_duplicate_classes(docs, config).filter("key = keeper").select("key")
    )
    canonical_rows = to_keyed_rows(docs).join(canonical_keys, "key", "left_semi")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        canonical_rows.withColumn("turn", row_number).filter("turn = 1").select("row.*")
    )

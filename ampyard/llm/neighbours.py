"""Approximate cosine nearest neighbour search using balanced posting lists (based on SPANN, Chen et al. 2021).

Centroids are fitted on a bounded sample and held in memory as a graph. Each vector is assigned to its nearest
posting list, and vectors near a boundary are replicated to several. A query traverses the graph and probes the
lists whose distance is within a pruning ratio of the nearest list's. The ratio is calibrated against
brute-force search to reach a target recall.

Input tables need `vec_id` and `embedding`; other columns are ignored. A row is skipped if its id is null, or its
vector is null, zero, not of the table's most common dimension, or has a null or non-finite component.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    row_number,
    shiftrightunsigned,
    size,
    xxhash64,
)

from ampyard.llm.arrays import blocks
from ampyard.llm.centroids import (
    CentroidGraph,
    assign,
    fit_balanced_centroids,
    pairwise_distances,
)
from ampyard.llm.corpus import (
    broadcast,
    explode_shard_ids,
    shard_id,
    checkpoint_to_table,
)
from ampyard.session import Scratch, create_single_partition_df

log = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class IndexSettings:
    """Index build parameters. `neighbours` is the maximum number of results per query.

    At most `max_lists` centroids are fitted, on a sample of at most `sample_numbers` vector components in
    total, which bounds the broadcast size. Lists may therefore exceed `list_size`, and are searched in tiles of
    `tile_rows` postings by `tile_rows` queries. The pruning ratio is calibrated on `trial_queries` sampled vectors.
    """

    neighbours: int = 5
    recall: float = 0.98
    list_size: int = 256
    replicas: int = 8
    boundary_ratio: float = 1.1
    max_lists: int = 32_768
    sample_numbers: int = 1 << 23
    trial_queries: int = 256
    tile_rows: int = 4096


@dataclass(frozen=True)
class VectorIndex:
    """An index of `postings` (`list`, `vec_id`, `vector`) with its centroid graph, list sizes and pruning ratio."""

    settings: IndexSettings
    postings: DataFrame
    graph: CentroidGraph
    list_sizes: np.ndarray
    ratio: float


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as matrix rows, scaling each by a power of two to keep cosines exact and avoid overflow."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = list_array.flatten().to_numpy().reshape(len(list_array), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _l2_normalize(_to_scaled_matrix(vectors)).astype(np.float32)


def _vector_dimensions(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].value_lengths().to_numpy()


def _top_k_in_tile(
    queries: pa.Table, postings: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's top postings, selecting candidates by matrix product and then rescoring each pair."""
    hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if queries.num_rows and postings.num_rows:
        vec_ids = postings["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(postings["vector"])
        unit_vectors = _l2_normalize(vectors)
        batch_size = max(_CELLS_PER_BATCH // len(vec_ids), 1)
        limit = min(k + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids))
        for start in range(0, queries.num_rows, batch_size):
            batch = queries.slice(start, batch_size)
            query_ids = batch["query_id"].to_numpy()
            query_vectors = _to_scaled_matrix(batch["query"])
            not_self = query_ids[:, None] != vec_ids
            approx_scores = np.where(
                not_self, _l2_normalize(query_vectors) @ unit_vectors.T, -np.inf
            )
            is_candidate = not_self & (
                approx_scores
                >= np.partition(approx_scores, -limit, axis=1)[:, [-limit]] - 1e-12
            )
            for query_id, query, mask in zip(query_ids, query_vectors, is_candidate):
                candidates = vectors[mask]
                candidate_ids = vec_ids[mask]
                norm_products = np.sqrt(
                    (candidates * candidates).sum(axis=1)
                ) * np.sqrt((query * query).sum())
                scores = (candidates * query).sum(axis=1) / norm_products
                top_indices = np.lexsort((candidate_ids, -scores))[:limit]
                hits.append(
                    (
                        np.full(len(top_indices), query_id),
                        candidate_ids[top_indices],
                        scores[top_indices],
                    )
                )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)],
        ["query_id", "vec_id", "score"],
    )


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct hits per query. Spark applies the first rank limit before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_hits = hits.withColumn("rank", dense_rank().over(window)).filter(
        col("rank") <= k
    )
    distinct_hits = top_hits.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return distinct_hits.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )


def _calibrate_pruning_ratio(
    queries: pa.Table,
    vectors: DataFrame,
    postings: DataFrame,
    graph: CentroidGraph,
    settings: IndexSettings,
) -> float:
    """Return the smallest pruning ratio that reaches the target recall on the calibration queries."""
    queries_bc = vectors.sparkSession.sparkContext.broadcast(queries)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _CELLS_PER_BATCH, _vector_dimensions):
            yield from _top_k_in_tile(
                queries_bc.value, block, settings.neighbours
            ).to_batches()

    ground_truth = _ranked(
        vectors.mapInArrow(search_brute_force, _HITS_SCHEMA), settings.neighbours
    )
    neighbour_postings = postings.join(F.broadcast(ground_truth), "vec_id")
    neighbour_lists = neighbour_postings.groupBy("query_id", "vec_id").agg(
        collect_set("list")
    )
    ratios = pairwise_distances(_to_unit_vectors(queries["query"]), graph.centroids)
    ratios /= ratios.min(axis=1, keepdims=True)
    ratios_by_query = dict(zip(queries["query_id"].to_pylist(), ratios))
    required_ratios = np.array(
        [
            ratios_by_query[query_id][list_ids].min()
            for query_id, _, list_ids in neighbour_lists.collect()
        ]
        or [1.0]
    )
    ratio = float(np.quantile(required_ratios, settings.recall, method="higher")) * (
        1 + 1e-4
    )
    log.info(
        "A pruning ratio of %.3f gives a recall of %.3f on trial queries.",
        ratio,
        np.mean(required_ratios <= ratio),
    )
    return ratio


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex | None:
    """Build an index over all valid rows, or return None if there are none.

    Duplicate rows are dropped. Identical vectors tie for every query and ties go to the smaller id, so
    keeping only the `neighbours` + 1 smallest ids per distinct vector does not change any result.
    """
    spark = embeddings.sparkSession
    valid_vectors = _filter_valid_vectors(embeddings)
    dim_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
    most_common_dim = dim_counts.orderBy(desc("count"), "length").first()
    if most_common_dim is None:
        return None
    duplicate_rank = dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    vectors = valid_vectors.filter(size("vector") == most_common_dim.length).withColumn(
        "turn", duplicate_rank
    )
    with Scratch(spark) as scratch:
        vectors = checkpoint_to_table(
            vectors.filter(col("turn") <= settings.neighbours + 1)
            .drop("turn")
            .distinct(),
            scratch,
        )
        num_vectors = vectors.count()
        max_sample_rows = max(settings.sample_numbers // most_common_dim.length, 1)
        sample_hash = shiftrightunsigned(xxhash64("vec_id", "vector"), 1)
        oversampled = vectors.filter(
            sample_hash / 2.0**63 <= (1.1 * max_sample_rows + 100) / num_vectors
        )
        sample = (
            oversampled.withColumn("draw", sample_hash)
            .orderBy("draw")
            .limit(max_sample_rows)
            .toArrow()
            .sort_by("draw")
        )
        num_lists = min(
            -(-num_vectors // settings.list_size),
            settings.max_lists,
            -(-sample.num_rows // 4),
        )
        graph = CentroidGraph.build(
            fit_balanced_centroids(_to_unit_vectors(sample["vector"]), num_lists)
        )
        centroids_bc = spark.sparkContext.broadcast(graph.centroids)

        def assign_to_lists(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, _CELLS_PER_BATCH, _vector_dimensions):
                row_indices, list_ids = assign(
                    _to_unit_vectors(block["vector"]),
                    centroids_bc.value,
                    settings.replicas,
                    settings.boundary_ratio,
                )
                yield block.take(row_indices).append_column(
                    "list", pa.array(list_ids, pa.int32())
                )

        postings = checkpoint_to_table(
            vectors.mapInArrow(
                assign_to_lists, "vec_id long, vector array<double>, list int"
            )
        )
        calibration_rows = sample.take(
            np.arange(min(settings.trial_queries, sample.num_rows))
        )
        calibration_queries = pa.table(
            {
                "query_id": calibration_rows["vec_id"],
                "query": calibration_rows["vector"],
            }
        )
        ratio = _calibrate_pruning_ratio(
            calibration_queries, vectors, postings, graph, settings
        )
    posting_counts = postings.groupBy("list").count().toArrow()
    list_sizes = np.bincount(
        posting_counts["list"].to_numpy(), posting_counts["count"].to_numpy(), num_lists
    ).astype(np.int64)
    return VectorIndex(settings, postings, graph, list_sizes, ratio)


def _select_probe_lists(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Add the `lists` to probe per query: those within the pruning ratio, extended until one has enough rows."""
    index_bc = broadcast(queries.sparkSession, (index.graph, index.list_sizes))
    ratio = index.ratio
    min_list_size = index.settings.neighbours + 1

    def select_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, list_sizes = index_bc.value
        for block in blocks(batches, 1 << 16, _vector_dimensions):
            probe_lists = []
            for query in _to_unit_vectors(block["vector"]):
                list_ids, distances = graph.search(query, ratio)
                first_large_idx = np.append(
                    list_sizes[list_ids] >= min_list_size, True
                ).argmax()
                probe_lists.append(
                    list_ids[
                        : max(
                            np.count_nonzero(distances <= ratio * distances[0]),
                            first_large_idx + 1,
                        )
                    ]
                )
            yield block.append_column(
                "lists", pa.array(probe_lists, pa.list_(pa.int32()))
            )

    valid_queries = _filter_valid_vectors(queries).filter(
        size("vector") == index.graph.centroids.shape[1]
    )
    return valid_queries.mapInArrow(
        select_lists, "vec_id long, vector array<double>, lists array<int>"
    )


def search(index: VectorIndex | None, queries: DataFrame) -> DataFrame:
    """Return approximate nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and exact cosine `score`.

    A query never matches its own id, and ties go to the smaller id. Rows with the same id are deduplicated,
    keeping the highest score. The result is empty if there are no valid queries or `index` is None.
    """
    spark = queries.sparkSession
    if index is None:
        return _ranked(create_single_partition_df(spark, [], _HITS_SCHEMA), 1)
    k = index.settings.neighbours
    tile_rows = index.settings.tile_rows
    probes = checkpoint_to_table(_select_probe_lists(index, queries)).select(
        col("vec_id").alias("query_id"),
        col("vector").alias("query"),
        explode("lists").alias("list"),
    )
    query_counts = probes.groupBy("list").count().collect()
    columns_per_list = (index.list_sizes // tile_rows + 1).tolist()
    grid_shapes = [
        (list_id, num_queries // tile_rows + 1, columns_per_list[list_id])
        for list_id, num_queries in query_counts
    ]

    def group_by_tile(df: DataFrame, row: Column, column: Column) -> GroupedData:
        shapes_df = F.broadcast(
            create_single_partition_df(
                spark, grid_shapes, "list int, rows int, columns int"
            )
        )
        tiled_df = (
            df.join(shapes_df, "list")
            .withColumn("row", row)
            .withColumn("column", column)
        )
        return tiled_df.drop("rows", "columns").groupBy("list", "row", "column")

    tiles = group_by_tile(
        probes, shard_id("query_id", "rows"), explode_shard_ids("columns")
    ).cogroup(
        group_by_tile(
            index.postings, explode_shard_ids("rows"), shard_id("vec_id", "columns")
        )
    )
    return _ranked(
        tiles.applyInArrow(
            lambda tile_queries, tile_postings: _top_k_in_tile(
                tile_queries, tile_postings, k
            ),
            _HITS_SCHEMA,
        ),
        k,
    )

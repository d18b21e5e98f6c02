"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk 2018)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ampyard.llm.corpus import aggregate_for_skew_join, checkpoint_to_table
from ampyard.session import Scratch

# The graph is contracted until at most this many edges remain.
MAX_LOCAL_EDGES = 200_000


def _select_parents(edges: DataFrame, level: int) -> DataFrame:
    """For each node `at`, select the minimum of itself and its neighbours by sort key as `parent`.

    The first level orders by node id, which collapses a star around its smallest node. Later levels order by
    hash, which shrinks a graph of any shape by a constant factor.
    """

    def sort_key(node_col: str) -> Column:
        return xxhash64(node_col, lit(level)) if level else col(node_col)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("at"), min_endpoint.alias("first")
    )
    return aggregate_for_skew_join(
        endpoints, "at", min_by("first", sort_key("first")).alias("parent")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            edges.join(parents.toDF(endpoint, "parent"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("parent", endpoint)
        )
    ordered = edges.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered.distinct()


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find(b)] = find(a)
    if parent:
        yield pa.record_batch({"node": list(parent), "root": list(map(find, parent))})


def connected_components(
    edges: DataFrame,
    scratch: Scratch | None = None,
    max_local_edges: int = MAX_LOCAL_EDGES,
) -> DataFrame:
    """Return each non-root `node` in `edges` with `root`, the representative node of its component.

    `edges` has two columns of node ids. Each level merges neighbours with one aggregation and two joins, so
    the edges of a high-degree node are never collected in one place. Only the final contracted graph, which
    is bounded in size, is processed in a single task.
    """
    with Scratch(edges.sparkSession) as temp_scratch:
        edges, levels = checkpoint_to_table(edges.toDF("a", "b"), temp_scratch), []
        while not levels or edges.count() > max_local_edges:
            levels.append(_select_parents(edges, len(levels)))
            edges = checkpoint_to_table(
                _contract_edges(edges, levels[-1]), temp_scratch
            )
        roots = edges.coalesce(1).mapInArrow(_union_find, "node long, root long")
        while levels:
            joined = levels.pop().join(roots.toDF("parent", "root"), "parent", "left")
            roots = joined.select(
                col("at").alias("node"), coalesce("root", "parent").alias("root")
            )
            roots = checkpoint_to_table(
                roots.filter("node != root"), temp_scratch if levels else scratch
            )
        return roots

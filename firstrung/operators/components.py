"""Connected components by iterative graph contraction.

Each iteration partitions the edges by a pseudo-randomly chosen endpoint. Each task contracts its
local components to their smallest node. A node seen by several tasks links their local roots, and
these links are the edges of the next iteration. Randomization makes the iteration count independent
of the node numbering: even a single long chain shrinks by a constant fraction per iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    when,
    xxhash64,
)

from firstrung.operators.joins import lookup_join
from firstrung.sinks.scratch import materialize, workspace

# Number of edges a task holds in memory at a time. Larger partitions are contracted in chunks.
EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Find the connected components of undirected edges, given as two columns of one sortable type.

    Returns `node` and `component`, the smallest node reachable from it, for every node that has an
    edge to another node. Edges with a null endpoint are ignored.
    """
    edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    with workspace(edges.sparkSession) as store:
        parents = []
        while not parents or not edges.isEmpty():
            contracted = store(_find_local_roots(edges, len(parents), edges_per_chunk))
            parent = array_min("roots")
            parents.append(contracted.select("node", parent.alias("parent")))
            other_roots = explode(array_remove("roots", parent))
            edges = contracted.select(parent.alias("a"), other_roots.alias("b"))

        labels = parents.pop().toDF("node", "component")
        while parents:
            labels = _propagate_labels(labels, parents.pop())
        return materialize(labels)


def _find_local_roots(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Return each `node` with the `roots` it was contracted to, at most one per chunk."""

    def contract(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[endpoint] for endpoint in ("a", "b") for batch in chunk]
        )
        nodes = endpoints.unique().sort()
        a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield contract(chunk)
                chunk = []
        if chunk:
            yield contract(chunk)

    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    partition_key = when(hash_a < hash_b, col("a")).otherwise(col("b"))
    # Rebalancing lets Spark split a high-degree node's edges across tasks. Sorting makes retries
    # deterministic: a retried task gets the same chunks, and so the same roots, as its first attempt.
    rebalanced = edges.withColumn("owner", partition_key).hint("rebalance", "owner")
    sorted_edges = rebalanced.sortWithinPartitions("owner", "a", "b").drop("owner")
    node_type = edges.schema["a"].dataType.simpleString()
    local_roots = sorted_edges.mapInArrow(
        contract_chunks, f"node {node_type}, root {node_type}"
    )
    return local_roots.groupBy("node").agg(collect_set("root").alias("roots"))


def _propagate_labels(labels: DataFrame, parents: DataFrame) -> DataFrame:
    """Assign each node its parent's label. An unlabelled parent is the root of its component."""
    labelled = lookup_join(
        parents, labels.withColumnRenamed("node", "parent"), "parent"
    )
    return labelled.select("node", coalesce("component", "parent").alias("component"))

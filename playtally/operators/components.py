"""Connected components by iterative graph contraction.

Each task contracts its partition of the graph to one label per local component. Labels that share
a node form the next, smaller graph. Labels are chosen with a new hash seed in each iteration, so
each pass eliminates a constant fraction of the nodes regardless of path length (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020).
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from playtally.operators.joins import skew_safe_join
from playtally.schemas import build_schema
from playtally.workspace import materialize

# Limits the number of edges a task buffers in memory at once.
EDGES_PER_CHUNK = 2_000_000


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the `src`-`dst` edges into `roots` and return each node's lowest connected node."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _label_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Label each node in `edges` with the lowest-hash node of its local component."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[node_indices] = np.concatenate(
        [edges["a_hash"].to_numpy(), edges["b_hash"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    src, dst = np.split(np.argsort(hash_order)[node_indices], 2)

    roots = merge_roots(np.arange(len(hash_order)), src, dst)
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"node": nodes, "label": nodes.take(roots)})


def _contract_graph(edges: DataFrame, seed: int, links_per_chunk: int) -> DataFrame:
    """Return a `label` for each `node` from every chunk that contains one of its edges."""

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= links_per_chunk:
                yield _label_local_components(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield _label_local_components(pa.Table.from_batches(chunk))

    node_type = edges.schema["a"].dataType
    # Rebalancing co-locates each node's edges but splits high-degree nodes across tasks.
    return (
        edges.union(edges.select("b", "a"))
        .hint("rebalance", "a")
        .withColumns(
            {
                f"{endpoint}_hash": xxhash64(lit(seed), endpoint)
                for endpoint in ("a", "b")
            }
        )
        .mapInArrow(label_chunks, build_schema(node=node_type, label=node_type))
    )


def connected_components(
    edges: DataFrame, *, links_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each `node` in `edges` with its component's `group_id` (lowest node) and `group_size`.

    `edges` must have two non-null columns of the same type. Direction and duplicates are ignored.
    """
    edges, root_mappings = edges.toDF("a", "b"), []
    for seed in itertools.count():
        labels = materialize(_contract_graph(edges, seed, links_per_chunk))
        root_mappings.append(labels.groupBy("node").agg(F.min("label").alias("leader")))
        unmerged_labels = skew_safe_join(labels, root_mappings[-1], "node").filter(
            col("label") != col("leader")
        )
        edges = materialize(
            unmerged_labels.select("label", "leader").distinct().toDF("a", "b")
        )
        if edges.isEmpty():
            break

    # Resolve roots from the smallest graph to the largest to process the full node set only once.
    assignments = root_mappings.pop()
    for mapping in reversed(root_mappings):
        resolved = skew_safe_join(
            mapping, assignments.toDF("leader", "final"), "leader", "left"
        )
        root = coalesce("final", "leader").alias("leader")
        assignments = materialize(resolved.select("node", root))
    components = assignments.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return skew_safe_join(assignments, components, "leader").drop("leader")

"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playtally.functions.aggregates import total
from playtally.functions.columns import all_not_null
from playtally.operators.joins import skew_safe_join, union_tables
from playtally.workspace import cached, materialize, new_intermediate_path, store_step

EDGES_PER_CHUNK = 100_000
_EDGES_PER_TASK = 5_000_000


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    *,
    edges_per_piece: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Compute the `score` of each `node` after `iterations` steps from a uniform distribution.

    `edges` has columns `node`, `target` and `weight`. Dangling nodes distribute their score evenly
    across all nodes, and scores sum to 1. Edges are partitioned once, with high-degree nodes split
    into chunks, so only scores are shuffled afterwards. Each iteration is checkpointed until the
    next is written, so losing an executor costs one iteration. Nodes must be distinct. They are
    shuffled in every iteration, so numeric IDs are cheaper than strings.
    """
    edges = materialize(edges.select("node", "target", "weight"))
    out_edge_stats = edges.groupBy("node").agg(
        F.sum("weight").alias("outflow"),
        ceil(count("*") / edges_per_piece).alias("pieces"),
    )
    nodes = materialize(
        nodes.join(out_edge_stats, "node", "left").fillna({"pieces": 0})
    )
    num_nodes = max(nodes.count(), 1)
    normalized_edges = skew_safe_join(
        edges.filter(all_not_null("target")), nodes, "node"
    ).select(
        "node",
        pmod(xxhash64("target"), "pieces").alias("piece"),
        "target",
        (col("weight") / col("outflow")).alias("share"),
    )
    chunk_id = explode(sequence(lit(0), col("pieces") - 1)).alias("piece")
    scores = nodes.select("node", "pieces", lit(1 / num_nodes).alias("score"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    partitioned_edges = normalized_edges.repartition(
        max(parallelism, edges.count() // _EDGES_PER_TASK), "node", "piece"
    )
    checkpoint_path = None
    with cached(
        partitioned_edges.sortWithinPartitions("node", "piece")
    ) as cached_edges:
        for _ in range(iterations):
            source_scores = scores.filter(col("pieces") > 0).select(
                "node", chunk_id, "score"
            )
            contributions = cached_edges.join(source_scores, ["node", "piece"]).select(
                col("target").alias("node"),
                (col("share") * col("score")).alias("inflow"),
            )
            dangling_mass = (
                scores.filter(col("pieces") == 0).agg(total("score")).scalar()
            )
            score = (1 - damping) / num_nodes + damping * (
                col("inflow") + dangling_mass / num_nodes
            )
            scores = (
                union_tables([nodes.select("node", "pieces"), contributions])
                .groupBy("node")
                .agg(F.max("pieces").alias("pieces"), total("inflow").alias("inflow"))
                .filter(all_not_null("pieces"))
                .select("node", "pieces", score.alias("score"))
            )
            previous_path, checkpoint_path = checkpoint_path, new_intermediate_path(
                edges.sparkSession
            )
            scores = store_step(scores, checkpoint_path)
            if previous_path:
                previous_path.discard()
    return scores.select("node", "score")

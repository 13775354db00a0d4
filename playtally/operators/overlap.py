"""Exact pairwise overlap between a small number of large sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from playtally.functions.aggregates import jaccard
from playtally.schemas import LONG, build_schema
from playtally.workspace import materialize


def _count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        categories = batch["categories"].flatten().dictionary_encode()
        member_indices = batch["categories"].value_parent_indices().to_numpy()
        incidence = np.zeros((len(batch), len(categories.dictionary)))
        incidence[member_indices, categories.indices.to_numpy()] = 1
        cooccurrences = (incidence.T @ incidence).astype(np.int64)
        a, b = np.nonzero(cooccurrences)
        labels = categories.dictionary
        yield pa.record_batch(
            {"a": labels.take(a), "b": labels.take(b), "shared": cooccurrences[a, b]}
        )


def compute_category_overlap(
    df: DataFrame, member_col: str, category_col: str
) -> DataFrame:
    """Return the `shared` member count and `jaccard` score of overlapping categories `a` < `b`.

    Intended for many members and at most a few thousand categories. Instead of exploding each
    member's category pairs, tasks multiply each batch's incidence matrix with its transpose.
    """
    category_type = df.schema[category_col].dataType
    pair_counts = materialize(
        df.groupBy(member_col)
        .agg(collect_set(category_col).alias("categories"))
        .select("categories")
        .mapInArrow(
            _count_cooccurrences,
            build_schema(a=category_type, b=category_type, shared=LONG),
        )
        .filter(col("a") <= col("b"))
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
    category_sizes = pair_counts.filter(col("a") == col("b")).select("a", "shared")
    return (
        pair_counts.filter(col("a") < col("b"))
        .join(category_sizes.toDF("a", "a_size"), "a")
        .join(category_sizes.toDF("b", "b_size"), "b")
        .select(
            "a", "b", "shared", jaccard("shared", "a_size", "b_size").alias("jaccard")
        )
    )

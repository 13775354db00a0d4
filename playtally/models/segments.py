"""Listener segments, by k-means over each listener's mix of genres."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, greatest, lit, sort_array, struct

from playtally.catalog.cleaning import track_genres
from playtally.functions.columns import all_not_null
from playtally.operators.counting import count_by_keys
from playtally.operators.joins import skew_safe_join
from playtally.operators.ordering import with_row_index
from playtally.schemas import DOUBLE, INT, LONG, empty_table, build_schema
from playtally.workspace import materialize

SEGMENTS_SCHEMA = build_schema(user_id=LONG, segment=INT, distance=DOUBLE)


def compute_genre_shares(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Each genre's `share` of a user's plays, a play counting once per genre of its track."""
    heard = skew_safe_join(
        plays.filter(all_not_null("user_id")), track_genres(songs), "track_id"
    )
    share = col("plays") / F.sum("plays").over(Window.partitionBy("user_id"))
    counts = count_by_keys(heard, ["user_id", "track_genre"], "plays")
    return counts.select("user_id", "track_genre", share.alias("share"))


def _compute_centroid_distances(shares: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's squared distance to its segment's mean, from the non-zero shares alone."""
    placed = shares.join(members, "user_id")
    means = (
        placed.groupBy("segment", "track_genre")
        .agg(F.sum("share").alias("sum"))
        .join(count_by_keys(members, ["segment"], "size"), "segment")
        .select("segment", "track_genre", (col("sum") / col("size")).alias("mean"))
        .withColumn(
            "mean_norm", F.sum(col("mean") ** 2).over(Window.partitionBy("segment"))
        )
    )
    share = col("share")
    distance = F.sum(share * (share - 2 * col("mean"))) + F.max("mean_norm")
    return (
        skew_safe_join(placed, means, ["segment", "track_genre"])
        .groupBy("user_id", "segment")
        .agg(greatest(distance, lit(0.0)).alias("distance"))
    )


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Each user's shares as sparse `features`, with one axis per genre."""
    axes = with_row_index(
        shares.select("track_genre").distinct(), ["track_genre"], "axis"
    )
    mix = sort_array(collect_list(struct(col("axis").cast(INT).alias("axis"), "share")))
    # SQL has no constructor for sparse vectors, but can write the form in which they are stored.
    stored_form = struct(
        lit(0).cast("byte").alias("type"),
        lit(axes.count()).alias("size"),
        mix["axis"].alias("indices"),
        mix["share"].alias("values"),
    )
    rows = (
        skew_safe_join(shares, axes, "track_genre")
        .groupBy("user_id")
        .agg(stored_form.alias("features"))
    )
    return materialize(rows, build_schema(user_id=LONG, features=VectorUDT()))


def segment_listeners(
    plays: DataFrame, songs: DataFrame, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Each listener's `segment`, and the squared `distance` of their mix from its mean."""
    shares = materialize(compute_genre_shares(plays, songs))
    if shares.isEmpty():
        return empty_table(plays.sparkSession, SEGMENTS_SCHEMA)
    vectors = _build_feature_vectors(shares)
    model = KMeans(k=segments, seed=seed, predictionCol="segment").fit(vectors)
    return _compute_centroid_distances(
        shares, model.transform(vectors).select("user_id", "segment")
    )

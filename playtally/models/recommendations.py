"""Recommend tracks based on each listener's genre preferences.

A track's score is P(genre | listener) times the track's share of that genre's listeners.
Preferences are smoothed toward a global prior, so cold-start listeners get the overall chart.

Within a genre, tracks rank by popularity, as they do across all genres a listener has not played.
The best unplayed tracks are therefore near the top of a few popularity charts, and scoring only
those candidates gives exactly the same result as scoring the whole catalog.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from playtally.functions.aggregates import top_value
from playtally.functions.columns import all_not_null
from playtally.operators.counting import count_by_keys
from playtally.operators.joins import skew_safe_join, union_tables
from playtally.operators.ordering import top_per_group, with_row_index
from playtally.workspace import materialize

# Weight of the global genre prior, as an equivalent number of the listener's own tracks.
GLOBAL_PRIOR_WEIGHT = 10.0
CANDIDATES_PER_TASK = 1_000_000

_OVERALL = "overall"
_RANKS_PER_ROW = 10_000


def _assign_genre_charts(songs: DataFrame) -> DataFrame:
    """Assign each track the `chart` of its most common genre; tracks with no genre share one."""
    top_genre = top_value("track_genre", "listings")
    listings = count_by_keys(songs, ["track_id", "track_genre"], "listings")
    return listings.groupBy("track_id").agg(
        concat_ws(":", lit("genre"), top_genre).alias("chart")
    )


def _explode_rank_range(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """Explode to one row per `place` from `first` to `last`, in chunks to avoid a large array."""
    start = col("_start")
    return rows.withColumn(
        "_start", explode(sequence(first, last, lit(_RANKS_PER_ROW)))
    ).withColumn(
        "place", explode(sequence(start, least(last, start + _RANKS_PER_ROW - 1)))
    )


def _generate_candidates(
    interactions: DataFrame, preferences: DataFrame, count: int, tasks: int
) -> DataFrame:
    """Select enough top tracks per chart in a user's `preferences` to cover `count` unplayed ones.

    The weight at the last selected rank is a lower bound for those tracks. Candidates from any
    chart with a lower weight cannot reach the user's top `count`, so they are pruned.
    """
    chart_entries = count_by_keys(
        interactions, ["track_id", "chart"], "listeners"
    ).withColumns(
        {"chart": explode(array("chart", lit(_OVERALL))), "order": -col("listeners")}
    )
    charts = with_row_index(chart_entries, ["chart", "order", "track_id"], "place")
    chart_bounds = charts.groupBy("chart").agg(
        F.min("place").alias("top"), F.max("place").alias("end")
    )
    required_rank = col("top") + col("heard") + count - 1
    rank_ranges = skew_safe_join(preferences, chart_bounds, "chart").withColumn(
        "place", least("end", required_rank)
    )
    max_ranks = rank_ranges.groupBy("chart").agg(F.max("place").alias("reach"))
    truncated_charts = skew_safe_join(charts, max_ranks, "chart").filter(
        col("place") <= col("reach")
    )
    ranked_tracks = materialize(
        truncated_charts.select("place", "track_id", "listeners")
    )

    weight = col("appeal") * col("listeners")
    lower_bound = when(required_rank <= col("end"), weight).otherwise(0.0)
    # Set the partition count explicitly: preference rows are small but explode into many ranks.
    thresholds = (
        skew_safe_join(rank_ranges, ranked_tracks.drop("track_id"), "place")
        .select(
            "user_id",
            "appeal",
            "top",
            col("place").alias("last"),
            lower_bound.alias("floor"),
        )
        .repartition(tasks, "user_id")
        .withColumn("floor", F.max("floor").over(Window.partitionBy("user_id")))
    )
    candidates = skew_safe_join(
        _explode_rank_range(thresholds, col("top"), col("last")), ranked_tracks, "place"
    )
    eligible_candidates = candidates.filter(weight >= col("floor"))
    return eligible_candidates.select("user_id", "track_id", weight.alias("weight"))


def recommend(plays: DataFrame, songs: DataFrame, count: int = 10) -> DataFrame:
    """Return each listener's top `count` tracks among those played only by other listeners.

    `score` is the modeled probability of choosing the track. Plays are deduplicated by listener
    and track, so repeat plays don't raise the score.
    """
    pair_keys = ["user_id", "track_id"]
    user_tracks = plays.filter(all_not_null("user_id")).select(*pair_keys).distinct()
    interactions = materialize(
        skew_safe_join(user_tracks, _assign_genre_charts(songs), "track_id")
    )
    user_chart_counts = materialize(
        count_by_keys(interactions, ["user_id", "chart"], "heard")
    )
    user_totals = user_chart_counts.groupBy("user_id").agg(
        F.sum("heard").alias("heard")
    )
    chart_totals = user_chart_counts.groupBy("chart").agg(
        F.sum("heard").alias("audience")
    )
    num_pairs = interactions.count()
    parallelism = plays.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        (2 * num_pairs + count * user_chart_counts.count()) // CANDIDATES_PER_TASK,
    )

    # A track's weight is its listener count times the chart's `appeal` for this user.
    prior_term = lit(GLOBAL_PRIOR_WEIGHT / max(num_pairs, 1))
    user_term = col("heard") / col("audience")
    preferences = union_tables(
        [
            skew_safe_join(user_chart_counts, chart_totals, "chart").withColumn(
                "appeal", user_term + prior_term
            ),
            user_totals.withColumns({"chart": lit(_OVERALL), "appeal": prior_term}),
        ]
    )
    candidates = _generate_candidates(interactions, preferences, count, num_partitions)
    unique_candidates = candidates.groupBy(*pair_keys).agg(
        F.max("weight").alias("weight")
    )
    unplayed_tracks = unique_candidates.join(interactions, pair_keys, "left_anti")
    top_tracks = top_per_group(
        unplayed_tracks, ["user_id"], [desc("weight"), "track_id"], count
    )
    score = (col("weight") / (col("heard") + GLOBAL_PRIOR_WEIGHT)).alias("score")
    return top_tracks.join(user_totals, "user_id").select(
        "user_id", "rank", "track_id", score
    )

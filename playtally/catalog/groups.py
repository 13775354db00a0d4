"""Connected components in the catalog: artist collaborations and duplicate recordings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from playtally.catalog.cleaning import CREDIT_SEPARATOR, split_artist_names
from playtally.functions.aggregates import set_digest, total
from playtally.functions.columns import all_not_null
from playtally.operators.components import connected_components
from playtally.operators.counting import count_by_keys
from playtally.operators.joins import skew_safe_join
from playtally.workspace import materialize


def _with_connected_components(
    nodes: DataFrame, id_column: str, edges: DataFrame
) -> DataFrame:
    """Add `group_id` and `group_size`; an isolated node forms its own component."""
    components = connected_components(edges).withColumnRenamed("node", id_column)
    return nodes.join(components, id_column, "left").withColumns(
        {
            "group_id": coalesce("group_id", id_column),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _count_collaborators(credit_artists: DataFrame) -> DataFrame:
    """Count the distinct other artists that each artist shares a credit with.

    Artists with the same set of credits (hashed as `career`) have the same count, so it is computed
    once. The largest credit is counted by its size, and only the others are joined to find more
    collaborators. This avoids a quadratic self-join on a credit with very many artists.
    """
    artists = materialize(
        credit_artists.groupBy("artist").agg(
            set_digest("credit").alias("career"),
            F.max(struct("size", "credit")).alias("longest"),
        )
    )
    shared_credits = credit_artists.filter(col("size") > 1)
    other_credits = (
        skew_safe_join(shared_credits, artists, "artist")
        .filter(col("credit") != col("longest.credit"))
        .select("career", "credit", "longest")
        .distinct()
    )
    partners = shared_credits.select("credit", col("artist").alias("partner"))
    candidates = (
        skew_safe_join(other_credits, partners, "credit")
        .select("career", "partner", "longest.credit")
        .distinct()
    )
    extra_counts = count_by_keys(
        skew_safe_join(candidates, partners, ["credit", "partner"], "left_anti"),
        ["career"],
        "further",
    )
    collaborator_count = col("longest.size") - 1 + coalesce("further", lit(0))
    return skew_safe_join(artists, extra_counts, "career", "left").select(
        "artist", collaborator_count.alias("collaborators")
    )


def find_collaboration_groups(songs: DataFrame) -> DataFrame:
    """Group artists connected by shared credits, using the minimum name as the group id."""
    # Hash before the shuffle; next to the explode, the hash would be recomputed for each name.
    credits = (
        songs.select(sort_array(split_artist_names("artists")).alias("names"))
        .withColumn("credit", sha2(array_join("names", CREDIT_SEPARATOR), 256))
        .distinct()
    )
    credit_artists = materialize(
        credits.select(
            "credit",
            size("names").alias("size"),
            get("names", 0).alias("first"),
            "names",
        )
        .withColumn("artist", explode("names"))
        .drop("names")
    )
    edges = credit_artists.filter(col("artist") != col("first")).select(
        "first", "artist"
    )
    grouped = _with_connected_components(
        _count_collaborators(credit_artists), "artist", edges
    )
    return grouped.select("artist", "group_id", "group_size", "collaborators")


def _normalize_text(column_name: str) -> Column:
    return nullif(lower(trim(column_name)), lit(""))


def group_duplicate_recordings(songs: DataFrame, plays: DataFrame) -> DataFrame:
    """Return each track with its recording id and the total plays across that recording's tracks.

    Two listings are the same recording if they match on artist credit and on either title or
    positive duration, ignoring case and surrounding spaces. Tracks that share a match key are each
    linked to its minimum `track_id` rather than pairwise.
    """
    songs = songs.filter(all_not_null("track_id"))
    duration = when(col("duration_ms") > 0, col("duration_ms").cast("string"))
    match_keys = materialize(
        songs.select(
            "track_id",
            _normalize_text("artists").alias("credit"),
            posexplode(array(_normalize_text("track_name"), duration)).alias(
                "kind", "trait"
            ),
        ).filter(all_not_null("credit", "trait"))
    )
    join_key = ["credit", "kind", "trait"]
    with_min_id = skew_safe_join(
        match_keys,
        match_keys.groupBy(*join_key).agg(F.min("track_id").alias("anchor")),
        join_key,
    )
    edges = with_min_id.filter(col("anchor") != col("track_id")).select(
        "anchor", "track_id"
    )

    tracks = _with_connected_components(
        songs.select("track_id").distinct(), "track_id", edges.distinct()
    )
    track_plays = materialize(
        tracks.join(count_by_keys(plays, ["track_id"], "plays"), "track_id", "left")
    )
    recording_plays = track_plays.groupBy("group_id").agg(
        total("plays").alias("recording_plays")
    )
    return skew_safe_join(track_plays, recording_plays, "group_id").select(
        "track_id",
        col("group_id").alias("recording_id"),
        "group_size",
        "recording_plays",
    )

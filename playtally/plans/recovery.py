"""Handle late-arriving dimensions by holding unmatched plays until their track and user are loaded."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from playtally.functions.columns import all_not_null
from playtally.quality.checks import with_unknown_keys
from playtally.schemas import PLAYS_SCHEMA, STRING, build_schema
from playtally.sources.dimensions import Dimensions
from playtally.sources.tables import Table
from playtally.workspace import discarding_steps

# `release` identifies the retry in which a play's track and user were matched.
PENDING_PLAYS_SCHEMA = build_schema(
    PLAYS_SCHEMA, missing_before=STRING, missing_after=STRING, release=STRING
)


@dataclass(frozen=True)
class WaitingRoom:
    """Routes incoming plays to `plays` or `waiting`, and logs recovered plays in `released`.

    `missing_before` records which dimension was missing on arrival, and `missing_after` which was
    missing on the latest attempt: `track`, `user` or `both`. Plays with a null user or track ID can
    never match and are dropped.
    """

    dimensions: Dimensions
    plays: Table
    waiting: Table
    released: Table

    def _with_missing(self, plays: DataFrame) -> DataFrame:
        songs = self.dimensions.songs.snapshot()
        users = self.dimensions.users.snapshot()
        unknown_track = col("unknown_track")
        unknown_user = col("unknown_user")
        missing_dimension = (
            when(unknown_track & unknown_user, "both")
            .when(unknown_track, "track")
            .when(unknown_user, "user")
        )
        return with_unknown_keys(plays, songs, users).withColumn(
            "missing_after", missing_dimension
        )

    @discarding_steps()
    def admit(self, delivery_id: str, plays: DataFrame) -> None:
        """Route matched plays to `plays` and the rest to `waiting`. Idempotent per `delivery_id`.

        After an interruption, admit the delivery again before reloading songs or users.
        """
        checked_df = self._with_missing(
            plays.filter(all_not_null("user_id", "track_id"))
        )
        unmatched_df = checked_df.filter(all_not_null("missing_after")).withColumns(
            {"missing_before": col("missing_after"), "release": lit(None).cast(STRING)}
        )
        self.released.create(PENDING_PLAYS_SCHEMA)
        self.waiting.append(
            unmatched_df.select(*PENDING_PLAYS_SCHEMA.names), delivery_id
        )
        self.plays.append(
            checked_df.filter(isnull("missing_after")).select(*PLAYS_SCHEMA.names),
            delivery_id,
        )

    @discarding_steps()
    def retry(self) -> None:
        """Move pending plays that match the current songs and users to `plays`.

        Matches are first tagged with a release ID. Appends to the other tables are idempotent per
        ID, so rerunning from any point neither loses nor duplicates plays.
        """

        def assign_release_id(pending_df: DataFrame) -> DataFrame:
            release_id = when(isnull("missing_after"), f"release-{uuid.uuid4().hex}")
            checked_df = self._with_missing(pending_df.filter(isnull("release")))
            checked_df = checked_df.withColumn("release", release_id).select(
                *PENDING_PLAYS_SCHEMA.names
            )
            return pending_df.filter(all_not_null("release")).unionByName(checked_df)

        self.waiting.create(PENDING_PLAYS_SCHEMA)
        self.waiting.update(assign_release_id)
        matched_df = self.waiting.snapshot().filter(all_not_null("release"))
        for (release_id,) in matched_df.select("release").distinct().collect():
            release_df = matched_df.filter(col("release") == release_id)
            self.plays.append(release_df.select(*PLAYS_SCHEMA.names), release_id)
            self.released.append(release_df, release_id)
        self.waiting.update(lambda pending_df: pending_df.filter(isnull("release")))

    def held_plays(self) -> DataFrame:
        """Return all pending and released plays, with a `recovered` flag."""
        pending_df = self.waiting.read().filter(isnull("release"))
        combined_df = pending_df.unionByName(self.released.read())
        return combined_df.withColumn("recovered", all_not_null("release")).drop(
            "release"
        )

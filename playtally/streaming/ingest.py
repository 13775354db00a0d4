"""Streaming ingestion of inbox files.

The stream is only used to discover new files. Each batch claims them as a run of the `Inbox`, which
reads files of any layout and size and archives them as soon as they are loaded; Spark's own
`cleanSource` would wait for a later batch.

Spark skips empty files, names that start with `_` or `.`, and keys that it has already seen. A
heartbeat stream therefore forces a batch on every start and every trigger, and a batch below the
file limit claims all pending files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from playtally.operators.joins import skew_safe_join
from playtally.plans.kpi_run import KpiJob, accept_plays
from playtally.schemas import PLAY_RECORDS_SCHEMA, STRING, build_schema
from playtally.session import clone_session
from playtally.sources.folders import object_key
from playtally.sources.inbox import Inbox, Run
from playtally.sources.tables import Table
from playtally.streaming.base import file_stream_reader, start_foreach_batch

INGESTED_PLAYS_SCHEMA = build_schema(
    build_schema(object_key=STRING), PLAY_RECORDS_SCHEMA
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _watch_inbox(
    inbox: Inbox,
    load_run: Callable[[Run], None],
    every: str | None,
    files_per_batch: int | None,
) -> StreamingQuery:
    if inbox.archive_prefix is not None:
        raise ValueError(
            "a stream would take archived files for new ones; put the archive outside"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = inbox.waiting()
        if files_per_batch and batch_df.dropna().count() >= files_per_batch:
            pending_df = skew_safe_join(pending_df, batch_df, "object_key", "left_semi")
        if run := inbox.claim(pending_df):
            run.complete(load_run)

    # Completing an interrupted run archives its files, so the replayed batch won't reload them.
    if interrupted_run := inbox.unfinished_run():
        interrupted_run.complete(load_run)
    inbox.folder.make_folder()
    # Cap the listing parallelism; by default, Spark would launch one listing task per new file.
    parallelism = inbox.spark.sparkContext.defaultParallelism
    stream_session = clone_session(
        inbox.spark, {_LISTING_PARALLELISM_KEY: str(parallelism)}
    )
    new_files_df = (
        file_stream_reader(stream_session, files_per_batch)
        .load(
            str(inbox.folder),
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            recursiveFileLookup=True,
        )
        .select(object_key(inbox.folder).alias("object_key"))
    )
    heartbeat_df = stream_session.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    stream_df = new_files_df.union(heartbeat_df.select(lit(None).cast(STRING)))
    return start_foreach_batch(
        stream_df, process_batch, str(inbox.archive / "_checkpoint"), every
    )


def start_ingest(
    inbox: Inbox,
    plays: Table,
    rejects: Table,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each file's valid records to `plays` and invalid ones to `rejects`, exactly once."""

    def load_run(run: Run) -> None:
        plays.append(
            accept_plays(run, rejects).select(*INGESTED_PLAYS_SCHEMA.names), run.id
        )

    return _watch_inbox(inbox, load_run, every, files_per_batch)


def start_kpi_runs(job: KpiJob, *, every: str | None = None) -> StreamingQuery | None:
    """Run `job` on all pending files at each trigger. Return None if users or songs is empty.

    Batch size is unlimited because the KPIs are not additive across runs.
    """
    return (
        _watch_inbox(job.inbox, job.load, every, None)
        if job.dimensions.are_ready()
        else None
    )

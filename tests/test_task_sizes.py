"""Task count must scale with play volume, without increasing task size or shuffle per play."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, spark_partition_id, when

from playtally import session, workspace
from playtally.catalog.queries import artist_kpis
from playtally.kpis.enrichment import count_track_plays
from playtally.kpis.estimates import build_daily_genre_sketches
from playtally.kpis.queries import (
    approx_genre_reach,
    hourly_kpis,
    join_null_safe,
    kpi_metrics,
)
from playtally.listeners import sequences
from playtally.listeners.queries import genre_audience_overlap, peak_concurrent_plays
from playtally.models import recommendations
from playtally.models.queries import listener_segments, recommend_tracks
from playtally.operators import counting, similarity
from playtally.operators.joins import skew_safe_join
from playtally.operators.ordering import top_per_group
from playtally.plans.incremental import PlayHistory, backfill_runs
from playtally.schemas import PLAYS_SCHEMA, PLAY_RECORDS_SCHEMA
from playtally.session import overriding
from playtally.sources.csv_export import export_csv, read_export
from playtally.sources.dataset import Dataset
from playtally.sources.paths import StoragePath
from playtally.sources.tables import DatePartitionedTable, ParquetTable
from playtally.streaming.base import read_play_stream
from playtally.streaming.kpis import TrendingTracks
from playtally.streaming.queries import stream_hourly_kpis
from tests.support import (
    SimulatedCrash,
    assert_rows,
    at,
    final_plan,
    rows_of,
    stopping,
    table,
)


@pytest.fixture(scope="module")
def with_a_hit(spark, tmp_path_factory):
    """Write a skewed synthetic dataset in which one hot track has a third of the plays."""
    dataset_dir = tmp_path_factory.mktemp("hit")
    timestamp_expr = "timestamp_ntz'2025-03-03' + id * interval 3 seconds"
    tables = {
        "plays": spark.range(0, 48_000, 1, 8).selectExpr(
            "pmod(xxhash64(id), 20020) AS user_id",
            "md5(string(if(id % 3 = 0, 0, pmod(hash(id), 5010)))) AS track_id",
            f"{timestamp_expr} AS listen_time",
            "'plays.csv' AS source_file",
            f"{timestamp_expr} AS landed_at",
        ),
        "songs": spark.range(0, 5000, 1, 1).selectExpr(
            "id",
            "md5(string(id)) AS track_id",
            "string(id % 90) AS artists",
            "1000 + id AS duration_ms",
            "string(id % 7) AS track_genre",
        ),
        "users": spark.range(0, 20_010, 1, 1).selectExpr(
            "id % 20000 AS user_id", "md5(string(id)) AS user_name"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(dataset_dir / f"{name}.parquet"))
    return str(dataset_dir)


@pytest.fixture
def large(spark, with_a_hit, monkeypatch):
    """Load the skewed dataset with limits that force many tasks and prevent dimension broadcasts."""
    monkeypatch.setattr(session, "TASK_BYTES", 40 << 10)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}):
        yield Dataset(spark, with_a_hit)


def test_partitions_scale_with_input_without_modifying_caller_session(spark, large):
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with overriding(spark, {advisory_size_key: "8k"}):
        original_conf = spark.conf.getAll
        tuned_spark = large.plays.sparkSession
        assert spark.conf.getAll == original_conf
    assert (
        session.get_shuffle_partitions(tuned_spark) > 40
        and tuned_spark.conf.get(advisory_size_key) == "8192"
    )
    assert tuned_spark.conf.get("spark.sql.files.maxPartitionBytes") == str(
        session.TASK_BYTES
    )
    assert session.tune_session_for_input(spark, session.TASK_BYTES) is spark


def test_cube_task_count_scales_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(counting, "CELLS_PER_TASK", 40)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    df = spark.range(10 * num_tasks).selectExpr("id", "id % 2 AS a", "id % 5 AS b")
    cube_df = counting.count_distinct_cube(df, ["a", "b"], "id")
    assert re.search(rf"hashpartitioning\(id#\w+, {num_tasks}\)", final_plan(cube_df))
    assert_rows(cube_df.filter("level = 3"), [(3, None, None, 10 * num_tasks)])


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each intermediate table materialized during the test."""
    plans, store_step = [], workspace.store_step

    def spy_store_step(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store_step(df, *args, **kwargs)

    monkeypatch.setattr(workspace, "store_step", spy_store_step)
    return plans


def test_pair_counting_shuffles_once_with_bounded_task_size(
    spark, monkeypatch, stored_plans
):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 3)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    basket_items = [(basket, item) for basket in range(num_tasks) for item in "xyz"]
    df = table(
        spark,
        "basket long, item string",
        basket_items + [(-1, item) for item in "vwxy"],
    )
    similar_df = similarity.find_similar_items(
        df, ["basket"], "item", 1, min_shared=2, ordinary_items=3
    )
    assert_rows(
        similar_df.select("item", "partner", "shared"),
        [("x", "y", num_tasks + 1), ("y", "x", num_tasks + 1), ("z", "x", num_tasks)],
    )
    partition_counts = re.findall(
        r"hashpartitioning\(a#\w+, part#\w+, (\d+)", "".join(stored_plans)
    )
    assert partition_counts == [str(num_tasks)]


def test_export_splits_large_partition_into_multiple_files(spark, tmp_path):
    df = spark.range(0, 250_000, 1, 1)
    path = tmp_path / "export"
    export_csv(df, str(path))
    record_counts = [file.read_text().count("\n") - 1 for file in path.glob("*.csv")]
    assert sorted(record_counts) == [50_000, 100_000, 100_000]
    assert read_export(spark, str(path), df.schema).distinct().count() == 250_000


def test_in_place_play_count_shuffles_once_when_users_exceed_broadcast_threshold(large):
    counts_df = count_track_plays(large.plays, large.users, in_place=True)
    assert final_plan(counts_df).count("Exchange hashpartitioning") == 1
    assert_rows(counts_df, rows_of(count_track_plays(large.plays, large.users)))


@pytest.fixture
def first_plan(spark, large, monkeypatch):
    """Provide the final plan of a query's first intermediate table, or of its result if it has none."""

    def capture_and_abort(df, *args, **kwargs):
        raise SimulatedCrash(df)

    def get_plan(query):
        try:
            return final_plan(query(spark, large.folder))
        except SimulatedCrash as exc:
            return final_plan(*exc.args)

    monkeypatch.setattr(workspace, "store_step", capture_and_abort)
    return get_plan


def test_listener_segments_use_skew_join(first_plan):
    assert "skew=true" in first_plan(listener_segments)


def test_backfill_joins_only_unmatched_tracks_and_cleans_up_checkpoints(
    large, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        DatePartitionedTable,
        "replace_dates",
        lambda *args: plans.append(final_plan(args[1])),
    )
    checkpoint_dir = StoragePath(large.spark, workspace.get_checkpoint_dir(large.spark))
    existing_checkpoints = set(checkpoint_dir.matching("step-*"))
    backfill_runs(*large.star, str(tmp_path))
    assert re.search(r"BroadcastHashJoin.*track_id.*LeftAnti", plans[0])
    assert set(checkpoint_dir.matching("step-*")) == existing_checkpoints


def test_hourly_stream_uses_small_tasks_and_broadcast_joins(large, monkeypatch):
    captured = []

    def capture_append(_, df, load_id):
        captured.extend(
            [session.get_shuffle_partitions(df.sparkSession), final_plan(df)]
        )

    monkeypatch.setattr(DatePartitionedTable, "append", capture_append)
    with stopping(DatePartitionedTable, "append"):
        stream_hourly_kpis(large.spark, large.folder)
    num_partitions, plan = captured
    assert num_partitions > 40
    assert re.search(r"BroadcastHashJoin.*user_id.*LeftOuter", plan)
    assert re.search(r"BroadcastHashJoin.*track_id.*LeftAnti", plan)


def test_genre_sketches_use_skew_join(large):
    assert "skew=true" in final_plan(
        build_daily_genre_sketches(large.plays, large.songs)
    )


def test_recommendations_use_skew_join(first_plan):
    assert "skew=true" in first_plan(recommend_tracks)


def test_hourly_kpis_use_skew_join(first_plan):
    assert "skew=true" in first_plan(hourly_kpis)


def test_kpi_metrics_use_skew_join(first_plan):
    assert "skew=true" in first_plan(kpi_metrics)


def test_artist_kpis_use_skew_join(first_plan):
    assert "skew=true" in first_plan(artist_kpis)


def test_peak_concurrency_uses_skew_join(first_plan):
    assert "skew=true" in first_plan(peak_concurrent_plays)


def test_null_safe_join_uses_skew_join(first_plan):
    assert "skew=true" in first_plan(join_null_safe)


def test_pagerank_uses_numeric_ids_that_preserve_order_of_simultaneous_plays(
    spark, monkeypatch
):
    edges, pagerank = [], sequences.pagerank

    def spy_pagerank(nodes_df, edges_df, iterations):
        edges.extend(rows_of(edges_df))
        return pagerank(nodes_df, edges_df, iterations)

    monkeypatch.setattr(sequences, "pagerank", spy_pagerank)
    plays_df = table(
        spark,
        PLAY_RECORDS_SCHEMA,
        [(1, track_id, at("2025-03-03")) for track_id in "éaBa"],
    )
    scores_df = sequences.compute_track_pagerank(plays_df, 1)
    assert sorted(edges) == [(0, 1, 1), (1, 2, 1)]
    base_score = 0.05 + 0.85 / 9
    assert_rows(
        scores_df,
        [("B", base_score), ("a", base_score + 0.85 / 3), ("é", base_score + 0.85 / 3)],
    )


def test_genre_overlap_uses_skew_join(first_plan):
    assert "skew=true" in first_plan(genre_audience_overlap)


def test_trending_tracks_is_stateless_when_slide_does_not_divide_window(
    spark, large, tmp_path
):
    job = TrendingTracks(spark, str(tmp_path), "10 hours", "4 hours", places=2)
    query = job.start(read_play_stream(spark, large.path("plays"), files_per_batch=5))
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    counts_df = large.plays.selectExpr(
        "window(listen_time, '10 hours', '4 hours')", "track_id"
    )
    counts_df = counting.count_by_keys(counts_df, ["window", "track_id"], "n")
    expected_df = top_per_group(
        counts_df, ["window"], [counts_df["n"].desc(), "track_id"], 2
    )
    assert_rows(
        job.result(), rows_of(expected_df.select("window.*", "rank", "track_id", "n"))
    )


def test_merge_shuffles_history_once(spark, tmp_path, monkeypatch):
    plans, writer = [], DatePartitionedTable._writer

    def spy_writer(*args):
        plans.append(final_plan(writer(*args)._df))
        return writer(*args)

    monkeypatch.setattr(DatePartitionedTable, "_writer", spy_writer)
    history = PlayHistory(spark, str(tmp_path))
    ts = at("2025-03-09 02:30")
    history.merge(
        "1",
        table(
            spark, PLAYS_SCHEMA, [(1, "t", ts, filename, ts) for filename in "bab" * 9]
        ),
    )
    assert plans[0].count("Exchange hashpartitioning") == 1
    assert_rows(history.table.read(), [(1, "t", ts, ts.date(), 27, ts, ts, "a")])


@pytest.fixture
def untuned(spark, large):
    """Provide the large dataset in a session with Spark's default join settings."""
    defaults = {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0b",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with overriding(spark, defaults):
        yield large


def test_skew_safe_join_avoids_sort_with_default_join_settings(untuned):
    plan = final_plan(skew_safe_join(untuned.plays, untuned.songs, "track_id"))
    assert (
        re.search(r"ShuffledHashJoin\(skew=true\).*BuildRight", plan)
        and "Sort" not in plan
    )


def test_joined_by_track_reduces_hot_key_rows_per_partition(spark, untuned):
    def get_max_hot_key_rows(dataset):
        joined_df = skew_safe_join(dataset.plays, dataset.songs, "track_id")
        hot_key_count = count(when(col("id") == 0, col("user_id")))
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(hot_key_count)
        return max(play_count for _, play_count in rows_of(partition_counts_df))

    assert 2 * get_max_hot_key_rows(
        Dataset(spark, untuned.folder, joined_by_track=True)
    ) <= get_max_hot_key_rows(untuned)


@pytest.fixture
def assert_lean_join(spark, untuned, monkeypatch):
    """Check that a query uses a skew-optimized shuffled hash join on track_id with small partitions."""

    def capture_and_abort(*args, **kwargs):
        raise SimulatedCrash(next(arg for arg in args if isinstance(arg, DataFrame)))

    def check_join(query):
        try:
            df = query(spark, untuned.folder)
        except SimulatedCrash as exc:
            (df,) = exc.args
        assert re.search(r"ShuffledHashJoin\(skew=true\).*track_id", final_plan(df))
        advisory_size = df.sparkSession.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        assert int(advisory_size) == session.TASK_BYTES // 4

    monkeypatch.setattr(workspace, "store_step", capture_and_abort)
    monkeypatch.setattr(ParquetTable, "replace", capture_and_abort)
    return check_join


def test_listener_segments_use_hash_join_with_small_partitions(assert_lean_join):
    assert_lean_join(listener_segments)


def test_genre_reach_uses_hash_join_with_small_partitions(assert_lean_join):
    assert_lean_join(approx_genre_reach)


def test_recommendations_use_hash_join_with_small_partitions(assert_lean_join):
    assert_lean_join(recommend_tracks)


def test_candidate_generation_bounds_task_size_and_preserves_ties(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 3)
    track_ids = "aabbcd" * spark.sparkContext.defaultParallelism
    plays_df = table(spark, "user_id long, track_id string", enumerate(track_ids))
    songs_df = table(spark, "track_id string, track_genre string", zip("abcd", "xyyz"))
    recommended_df = recommendations.recommend(plays_df, songs_df, 1).select(
        "user_id", "track_id"
    )
    assert re.search(
        rf"hashpartitioning\(user_id#\w+, {len(track_ids)}\)",
        final_plan(recommended_df),
    )
    assert_rows(
        recommended_df, enumerate(track_ids.translate(str.maketrans("abcd", "baba")))
    )


def test_hourly_kpis_use_hash_join_with_small_partitions(assert_lean_join):
    assert_lean_join(hourly_kpis)


def test_kpi_metrics_use_hash_join_with_small_partitions(assert_lean_join):
    assert_lean_join(kpi_metrics)


def test_artist_kpis_use_hash_join_with_small_partitions(assert_lean_join):
    assert_lean_join(artist_kpis)


def test_null_safe_join_uses_hash_join_with_small_partitions(assert_lean_join):
    assert_lean_join(join_null_safe)


def test_genre_overlap_uses_hash_join_with_small_partitions(assert_lean_join):
    assert_lean_join(genre_audience_overlap)


def test_peak_concurrency_uses_hash_join_with_small_partitions(assert_lean_join):
    assert_lean_join(peak_concurrent_plays)

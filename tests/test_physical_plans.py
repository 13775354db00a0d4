"""Test physical plan properties that matter at scale but are not visible in small results."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, timestamp_seconds, when, xxhash64

from playtally.kpis import measures, queries
from playtally.kpis.enrichment import enrich
from playtally.quality.queries import validate_inputs
from playtally.session import overriding
from playtally.workspace import materialize, get_checkpoint_dir
from tests.support import final_plan

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


@pytest.fixture
def skewed(spark):
    """Return plays, songs and users where one user and one track each have a third of the plays."""
    n = col("id")
    plays = spark.range(0, 300_000, 1, 16).select(
        when(n % 3 == 0, 0).otherwise(pmod(xxhash64(n), 5000)).alias("user_id"),
        when(n % 3 == 1, 0)
        .otherwise(pmod(F.hash(n), 5000))
        .cast("string")
        .alias("track_id"),
        timestamp_seconds(n * 7).cast("timestamp_ntz").alias("listen_time"),
    )
    songs = spark.range(5000).selectExpr(
        "string(id) AS track_id", "string(id % 9) AS artists"
    )
    return plays, songs, spark.range(5000).toDF("user_id")


@pytest.mark.parametrize("report", [enrich, measures.hourly_kpis])
def test_aqe_splits_skewed_user_and_track_partitions(spark, skewed, report):
    with overriding(spark, LARGE_INPUT_CONF):
        assert final_plan(report(*skewed)).count("skew=true") >= 2


def test_genre_kpis_prune_unused_columns(spark, typical):
    plan = final_plan(queries.genre_kpis(spark, typical))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sorted(re.sub(r"#\w+", "", columns) for columns in scans) == [
        "id,track_id,popularity,duration_ms,track_genre",
        "user_id",
        "user_id,track_id",
    ]


def test_genre_and_hourly_kpis_reuse_play_aggregation(spark, typical):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = final_plan(queries.kpi_metrics(spark, typical))
    assert len(re.findall(r"FileScan.*plays\.parquet", plan)) == 2


@pytest.mark.parametrize(
    "query", [queries.top_tracks_per_genre, queries.sample_plays_per_day]
)
def test_window_group_limit_is_applied_before_shuffle(spark, typical, query):
    assert re.search(r"WindowGroupLimit.*Partial", final_plan(query(spark, typical)))


def test_null_key_filters_are_pushed_down_to_plays_scan(spark, typical):
    plan = final_plan(queries.genre_kpis(spark, typical))
    (scan,) = re.findall(r"FileScan parquet \[user_id#\w+,track_id.*", plan)
    assert re.search(r"PushedFilters: \[IsNotNull\(\w+\), IsNotNull\(\w+\)\]", scan)


def test_daily_sample_shuffles_only_by_day(spark, typical):
    plan = final_plan(queries.sample_plays_per_day(spark, typical))
    assert not re.search(r"Exchange hashpartitioning.*user_id", plan)


def test_kpi_cube_avoids_expand_operator(spark, typical):
    assert "Expand" not in final_plan(queries.kpi_cube(spark, typical))


def test_validation_scans_plays_once(spark, typical):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = final_plan(validate_inputs(spark, typical))
    assert len(re.findall(r"FileScan.*plays\.parquet", plan)) == 1


def test_shallow_pagination_avoids_global_sort(spark, typical):
    plan = final_plan(queries.ordered_page(spark, typical))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))

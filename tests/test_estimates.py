from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from playtally.kpis import estimates, queries
from playtally.statements import load_statement
from tests.support import rows_of, run_sql


def assert_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    for key, count in exact.items():
        assert abs(estimated[key] - count) <= max(0.03 * count, 1 if count else 0), key


def by_key(result):
    return {row[:-1]: row[-1] for row in rows_of(result)}


def test_hourly_estimates_are_within_tolerance(spark, data_dir):
    result_df = queries.approx_hourly_kpis(spark, data_dir)
    exact = run_sql(load_statement("calendar_hour_counts"), data_dir)
    for metric in ("unique_listeners", "distinct_tracks"):
        columns = ["hour_start", "play_count", metric]
        assert_close(by_key(result_df.select(columns)), by_key(exact.select(columns)))
    assert all(
        diversity == min(tracks / n, 1)
        for _, n, _, tracks, diversity in rows_of(result_df)
    )


def test_genre_reach_from_stored_sketches_is_within_tolerance(spark, data_dir):
    reference_sql = load_statement("genre_reach")
    result_df = queries.approx_genre_reach(spark, data_dir)
    assert_close(by_key(result_df), by_key(run_sql(reference_sql, data_dir)))


def assert_heavy_hitters(result_df, counts):
    total = sum(counts.values())
    rows = rows_of(result_df)
    assert {track for track, n in counts.items() if n >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for track, estimate, total_plays in rows:
        assert total_plays == total and counts[track] >= 0.001 * total
        assert abs(estimate - counts[track]) <= 0.0005 * total


def test_finds_heavy_hitter_tracks(spark, data_dir):
    reference_sql = load_statement("track_play_counts")
    counts = dict(rows_of(run_sql(reference_sql, data_dir)))
    assert_heavy_hitters(queries.approx_heavy_tracks(spark, data_dir), counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    track_id = (
        when(row_id % 10 == 0, -1 - floor(sqrt(row_id / 200)))
        .otherwise(row_id)
        .cast("string")
    )
    plays_df = spark.range(0, 1_000_000, 1, 8).select(track_id.alias("track_id"))
    counts = dict(rows_of(plays_df.groupBy("track_id").count()))
    assert_heavy_hitters(estimates.find_heavy_hitter_tracks(plays_df), counts)


def test_daily_sample_is_stratified_and_representative(spark, data_dir):
    reference_sql = load_statement("dated_plays")
    plays = rows_of(run_sql(reference_sql, data_dir))
    sample = rows_of(queries.sample_plays_per_day(spark, data_dir))
    daily_counts = Counter(row[0] for row in plays)
    assert Counter(row[:-1] for row in sample) <= Counter(plays)
    assert Counter(row[0] for row in sample) == {
        day: min(n, 100) for day, n in daily_counts.items()
    }
    assert all(
        row[-1] == pytest.approx(max(daily_counts[row[0]] / 100, 1)) for row in sample
    )
    for key_fn in (lambda row: row[2], lambda row: row[3].hour):
        residuals = Counter(map(key_fn, plays))
        for row in sample:
            residuals[key_fn(row)] -= row[-1]
        assert all(
            abs(residual) <= 0.03 * len(plays) for residual in residuals.values()
        )

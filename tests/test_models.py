import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, reverse, when

from playtally.functions.times import timestamp_literal
from playtally.models import (
    artificial,
    churn,
    forecast,
    genres,
    queries,
    recommendations,
)
from playtally.schemas import PLAY_RECORDS_SCHEMA
from playtally.sources.dataset import Dataset
from playtally.statements import load_statement
from tests.awkward_data import write_dataset
from tests.support import assert_matches_sql, assert_rows, at, rows_of, run_sql, table


def before_cutoff(plays):
    return plays.where(col("listen_time") < timestamp_literal(queries.CUTOFF))


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(3)
    track_genres = {
        f"t{n:02}": rng.choice(["a", "a", "b", "c", "", None]) for n in range(40)
    }
    interactions = {
        (user, track)
        for user in range(25)
        for track in rng.sample(sorted(track_genres), user + 1)
    }
    interactions |= {(30, track) for track in track_genres} | {
        (31, track) for track in sorted(track_genres)[2:]
    }
    invalid_plays = [(None, "t00"), (1, None), (1, "unlisted"), (40, "unlisted")]
    plays = table(
        spark,
        "user_id long, track_id string",
        [*interactions, *interactions, *invalid_plays],
    )
    songs = table(spark, "track_id string, track_genre string", track_genres.items())

    listener_counts = Counter(track for _, track in interactions)
    genre_counts = Counter(track_genres[track] for _, track in interactions)
    weight = recommendations.GLOBAL_PRIOR_WEIGHT
    expected = []
    for user in {user for user, _ in interactions}:
        user_genres = Counter(
            track_genres[track] for listener, track in interactions if listener == user
        )
        scored = sorted(
            (
                -(
                    user_genres[track_genres[track]] / genre_counts[track_genres[track]]
                    + weight / len(interactions)
                )
                * count,
                track,
            )
            for track, count in listener_counts.items()
            if (user, track) not in interactions
        )
        expected += [
            (user, rank, track, -score / (user_genres.total() + weight))
            for rank, (score, track) in enumerate(scored[:4], start=1)
        ]
    assert_rows(recommendations.recommend(plays, songs, 4), expected)


def test_recommendations_outperform_popularity_baseline(spark, typical):
    interactions = rows_of(run_sql(load_statement("tracks_heard"), typical))
    train_pairs = {(user, track) for user, track, is_train in interactions if is_train}
    test_pairs = {
        (user, track) for user, track, is_train in interactions if not is_train
    }
    listener_counts = Counter(track for _, track in train_pairs)
    ranked_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    baseline = {
        pair
        for user in {user for user, _ in train_pairs}
        for pair in [
            (user, track) for track in ranked_tracks if (user, track) not in train_pairs
        ][:10]
    }
    recommended = set(
        rows_of(queries.recommend_tracks(spark, typical).select("user_id", "track_id"))
    )
    assert len(recommended) == len(baseline) and not recommended & train_pairs
    assert len(recommended & test_pairs) > 1.3 * len(baseline & test_pairs)


def test_segments_are_compact_and_report_distance_to_centroid(spark, data_dir):
    counts = run_sql(load_statement("listener_genre_plays"), data_dir).to_pandas()
    segments = (
        queries.listener_segments(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("user_id")
    )
    assert sorted(segments.index) == sorted(counts.user_id.unique())
    if segments.empty:
        return
    features = counts.pivot(
        index="user_id", columns="track_genre", values="plays"
    ).fillna(0)
    features = features.div(features.sum(axis=1), axis=0).loc[segments.index]
    centroids = features.groupby(segments.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), centroids.index.get_indexer(segments.segment)
    ]
    assert set(segments.segment) <= set(range(8))
    assert np.allclose(segments.distance, assigned_sq_distances, rtol=1e-9, atol=1e-12)
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() > 0.95
    assert (
        assigned_sq_distances.sum()
        < 0.8 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_churn_outcomes_and_probabilities(spark, data_dir):
    result = queries.predict_listener_churn(spark, data_dir)
    assert_matches_sql(
        result.drop("churn_probability"), load_statement("churn_outcomes"), data_dir
    )
    assert all(0 <= probability <= 1 for _, probability, _ in rows_of(result))


def test_churn_meets_auc_threshold_without_data_leakage(spark, typical):
    result = queries.predict_listener_churn(spark, typical)
    predictions = result.toArrow().to_pandas()
    churned, retained = (
        predictions.churn_probability[predictions.churned == label].to_numpy()
        for label in (1, 0)
    )
    assert (np.sign(churned[:, None] - retained).mean() + 1) / 2 > 0.72

    pre_cutoff_result = churn.predict_churn(
        before_cutoff(Dataset(spark, typical).plays), queries.CUTOFF
    )
    assert_rows(pre_cutoff_result.drop("churned"), rows_of(result.drop("churned")))


def test_churn_probability_defaults_to_half_without_training_week(spark):
    plays = table(
        spark,
        PLAY_RECORDS_SCHEMA,
        [(1, None, at("2025-04-06 23:59:59")), (2, "t", None)],
    )
    assert_rows(churn.predict_churn(plays, queries.CUTOFF), [(1, 0.5, True)])


def test_every_unlabelled_track_gets_a_genre_from_training_set(spark, data_dir):
    result = queries.predict_track_genre(spark, data_dir)
    assert_matches_sql(
        result.drop("predicted_genre"), load_statement("tracks_to_classify"), data_dir
    )
    labels = rows_of(run_sql(load_statement("track_genres"), data_dir))
    training_genres = {genre for track, genre in labels if not track[-1:].isdigit()}
    assert {genre for _, _, genre in rows_of(result)} <= training_genres


def test_held_out_genres_are_predicted_without_label_leakage(spark, typical):
    predictions = rows_of(queries.predict_track_genre(spark, typical))
    labels = set(rows_of(run_sql(load_statement("track_genres"), typical)))
    assert (
        np.mean(
            [
                (track, genre) in labels
                for track, held_out, genre in predictions
                if held_out
            ]
        )
        > 0.8
    )

    data = Dataset(spark, typical)
    is_held_out = col("track_id").rlike("[0-9]$")
    corrupted_genre = when(is_held_out, reverse("track_genre")).otherwise(
        col("track_genre")
    )
    corrupted_songs = data.songs.withColumn("track_genre", corrupted_genre)
    assert_rows(
        genres.predict_genres(data.plays, corrupted_songs, is_held_out), predictions
    )


def test_genre_is_predicted_from_shared_listeners_without_artists(spark):
    songs = table(
        spark,
        "track_id string, artists string, track_genre string",
        [("a", None, "pop"), ("b", None, "pop"), ("c", None, "jazz"), ("x", None, None)]
        + [("unplayed", None, None)],
    )
    plays = [(1, "c"), (1, "x"), (None, "x"), (None, "a")]
    predictions = genres.predict_genres(
        table(spark, "user_id long, track_id string", plays), songs
    )
    assert_rows(predictions, [("x", False, "jazz"), ("unplayed", False, "pop")])


def test_forecast_covers_full_week_with_actual_counts(spark, data_dir):
    result = queries.forecast_hourly_plays(spark, data_dir)
    expected = run_sql(load_statement("forecast_week"), data_dir).drop_columns("flat")
    assert_rows(result.drop("forecast_plays"), rows_of(expected))
    assert all(0 <= row[2] < float("inf") for row in rows_of(result))


def test_forecast_outperforms_flat_baseline_without_data_leakage(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    result = queries.forecast_hourly_plays(spark, dataset_dir)
    baseline = run_sql(load_statement("forecast_week"), dataset_dir).to_pandas()
    comparison = result.toArrow().to_pandas().merge(baseline)
    country_series = [
        rows
        for _, rows in comparison.groupby("user_country")
        if rows.actual_plays.sum() >= 5000
    ]
    assert len(country_series) >= 2
    for rows in [
        *country_series,
        comparison.groupby("hour_start").sum(numeric_only=True),
    ]:
        mae = (rows.forecast_plays - rows.actual_plays).abs().mean()
        assert mae <= 0.85 * (rows.flat - rows.actual_plays).abs().mean()

    data = Dataset(spark, dataset_dir)
    pre_cutoff_result = forecast.forecast_plays(
        before_cutoff(data.plays), data.users, queries.CUTOFF
    )
    assert_rows(
        pre_cutoff_result.drop("actual_plays"), rows_of(result.drop("actual_plays"))
    )


@pytest.mark.parametrize("days", [3, 10])
def test_constant_daily_pattern_is_forecast_exactly_from_partial_week(spark, days):
    times = [at("2025-04-06 08:15") - timedelta(days=day) for day in range(days)]
    plays = table(spark, PLAY_RECORDS_SCHEMA, [(1, "t", time) for time in times * 2])
    users = table(spark, "user_id long, user_country string", [(1, "Velmoria")])
    for _, hour, predicted, _ in rows_of(
        forecast.forecast_plays(plays, users, date(2025, 4, 7))
    ):
        assert predicted == pytest.approx(2 if hour.hour == 8 else 0)


def test_flags_each_bot_pattern_but_not_organic_users(spark):
    def make_plays(user, plays_per_day, interval_minutes, track_count, days=1):
        start = at("2025-03-03 00:00")
        step = timedelta(minutes=interval_minutes)
        return [
            (user, f"t{n % track_count}", start + timedelta(days=day) + n * step)
            for day in range(days)
            for n in range(plays_per_day)
        ]

    bot_plays = (
        make_plays(1, 100, 3, 1)
        + make_plays(2, 72, 20, 50, days=3)
        + make_plays(3, 600, 0.1, 50)
    )
    heavy_user_plays = make_plays(4, 80, 3, 50, days=9)
    new_user_plays = make_plays(5, 4, 3, 1)
    duplicate_plays = make_plays(6, 1, 3, 1) * 500
    anonymous_plays = make_plays(None, 99, 3, 1)
    plays = table(
        spark,
        PLAY_RECORDS_SCHEMA,
        bot_plays
        + heavy_user_plays
        + new_user_plays
        + duplicate_plays
        + anonymous_plays,
    )
    durations = [(f"t{n}", 180_000) for n in range(45)]
    songs = table(spark, "track_id string, duration_ms long", durations)
    users = table(spark, "user_id long", [(1,), (1,), (2,), (4,), (5,), (6,)])
    scores = artificial.score_accounts(plays, songs, users)
    assert_rows(
        scores.where("flagged").select("user_id", "signs", "has_account"),
        [(1, ["looping"], True), (2, ["nonstop"], True), (3, ["overlapping"], False)],
    )
    assert_rows(
        artificial.filter_organic_users(plays, songs, users), [(4,), (5,), (6,)]
    )


def test_organic_kpis_exclude_flagged_users(spark, tmp_path, data_dir):
    scores = queries.detect_artificial_listening(spark, data_dir).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    flagged_ids = [row.user_id for row in scores if row.flagged]
    assert len(flagged_ids) <= 0.02 * len(scores)
    plays, songs, users = map(rows_of, Dataset(spark, data_dir).star)
    organic_plays = [play for play in plays if play[0] not in flagged_ids]
    organic_dir = write_dataset(tmp_path, plays=organic_plays, songs=songs, users=users)
    result = queries.organic_genre_kpis(spark, data_dir)
    assert_matches_sql(result, load_statement("genre_kpis"), organic_dir)

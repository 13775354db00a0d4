"""Test KPI calculations on a small dataset against hand-computed results."""

import pytest

from playtally.kpis.measures import genre_kpis, hourly_kpis, build_kpi_rows
from playtally.schemas import PLAY_RECORDS_SCHEMA, SONGS_SCHEMA
from tests.support import assert_rows, at, table


@pytest.fixture
def star(spark):
    plays = [
        (1, "tA", at("2024-06-25 10:00:00")),
        (2, "tA", at("2024-06-26 10:59:59")),
        (1, "tB", at("2024-06-25 10:30:00")),
        (3, "tC", at("2024-06-25 11:00:00")),
        (2, "tD", at("2024-06-25 23:59:59")),
        (3, "tA", None),
        (9, "tA", at("2024-06-25 10:05:00")),
        (1, "tZ", at("2024-06-25 10:06:00")),
    ]
    songs = [
        (1, "tA", "Ann", "One", "Alpha", 10, 100_000, "pop"),
        (2, "tB", "Bo;Cy", "Two", "Beta", 50, 200_000, "pop"),
        (3, "tB", "Bo;Cy", "Two", "Beta", 50, 200_000, "rock"),
        (None, "tC", None, None, None, None, 300_000, "jazz"),
        (5, "tD", "Dee", "Four", "Delta", 70, 400_000, None),
        (6, "tE", "Eve", "Five", "Echo", 90, 500_000, "folk"),
    ]
    users = table(spark, "user_id long", [(1,), (2,), (3,)])
    return (
        table(spark, PLAY_RECORDS_SCHEMA, plays),
        table(spark, SONGS_SCHEMA, songs),
        users,
    )


def test_genre_kpis_count_non_null_ids_and_select_most_played_track(star):
    assert_rows(
        genre_kpis(*star),
        [
            ("jazz", 0, 300_000.0, 0, "tC"),
            ("pop", 4, 125_000.0, 80, "tA"),
            ("rock", 1, 200_000.0, 50, "tB"),
        ],
    )


def test_hourly_kpis_aggregate_across_dates_and_break_ties_by_name(star):
    assert_rows(
        hourly_kpis(*star),
        [(10, 2, "Ann", 0.5), (11, 1, None, 1.0), (23, 1, "Dee", 1.0)],
    )


def test_listen_count_uses_row_count_when_id_column_is_missing(star):
    plays, songs, users = star
    listen_counts = genre_kpis(plays, songs.drop("id"), users).select(
        "track_genre", "listen_count"
    )
    assert_rows(listen_counts, [("jazz", 1), ("pop", 4), ("rock", 1)])


@pytest.mark.parametrize("unit, stored", [("ms", 125_000.0), ("s", 125.0)])
def test_stored_duration_uses_configured_unit(star, unit, stored):
    pop_kpis = build_kpi_rows(*star, duration_unit=unit).filter("track_genre = 'pop'")
    assert_rows(pop_kpis.select("avg_track_duration_sec"), [(stored,)])


def test_sums_beyond_64_bits_do_not_overflow(spark, star):
    songs = table(
        spark, SONGS_SCHEMA, [(1, "tA", "Ann", "One", "Alpha", 2**62, 2**62, "pop")] * 2
    )
    pop_kpis = build_kpi_rows(star[0], songs, star[2]).filter("kpi_type = 'genre'")
    assert_rows(
        pop_kpis.select("avg_track_duration_sec", "popularity_index"),
        [(2.0**62, 6 * 2.0**62)],
    )

"""Edge-case tests for the reports, using synthetic data and hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from playtally.catalog.queries import catalog_coverage
from playtally.feeds.queries import crew_payload_fields
from playtally.kpis.queries import genre_volume_alerts, weekly_country_charts
from playtally.listeners.queries import listening_sessions, peak_concurrent_plays
from tests.awkward_data import write_dataset
from tests.support import assert_rows, at

MONDAY = at("2025-03-03 00:00")
USERS = [(1, "u1", 20, "Velmoria", "2025-01-01")]


def plays(track_id, count=1, **offset):
    """Build `count` plays for user 1, one second apart, starting at `MONDAY` plus `offset`."""
    start = MONDAY + timedelta(**offset)
    return [
        (1, track_id, start + timedelta(seconds=n), "a.csv", MONDAY)
        for n in range(count)
    ]


def make_song(track_id, genre, minutes=3):
    return 1, track_id, "Ann", "One", "Alpha", 10, minutes * 60_000, genre


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_dataset(tmp_path, users=USERS, **tables)
    )


def test_new_session_starts_only_when_gap_exceeds_30_minutes(report):
    rows = (
        plays("a") + plays("b", seconds=1800) + plays("c", seconds=3600, microseconds=1)
    )
    sessions_df = report(listening_sessions, plays=rows)
    sessions_df = sessions_df.select(
        "session_number", "play_count", "first_track", "last_track"
    )
    assert_rows(sessions_df, [(1, 2, "a", "b"), (2, 1, "c", "c")])


def test_previous_rank_can_exceed_chart_size(report):
    first_week_plays = [play for track_id in "abcdefghijkl" for play in plays(track_id)]
    rows = (
        first_week_plays
        + plays("l", 2, days=7)
        + plays("new", days=13)
        + plays("l", days=21)
    )
    later_weeks_df = report(weekly_country_charts, plays=rows).filter(
        "week_start > '2025-03-03'"
    )
    assert_rows(
        later_weeks_df.selectExpr(
            "day(week_start)", "rank", "track_id", "previous_rank"
        ),
        [(10, 1, "l", 12), (10, 2, "new", None), (24, 1, "l", None)],
    )


def test_alert_thresholds_for_spike_drop_and_minimum_baseline_are_inclusive(report):
    # Play counts per genre: (total over the seven-day baseline, count on day eight).
    volumes = dict(a=(35, 10), b=(36, 10), c=(42, 3), d=(41, 3), e=(34, 99), f=(35, 0))
    rows = []
    for genre, (baseline_total, current_count) in volumes.items():
        rows += plays(genre, baseline_total) + plays(genre, current_count, days=7)
    alert_date = date(2025, 3, 10)
    assert_rows(
        report(
            genre_volume_alerts,
            plays=rows,
            songs=[make_song(genre, genre) for genre in volumes],
        ),
        [
            ("a", alert_date, 10, 5.0, "spike"),
            ("c", alert_date, 3, 6.0, "drop"),
            ("f", alert_date, 0, 5.0, "drop"),
        ],
    )


def test_gini_includes_unplayed_tracks(report):
    songs = [
        *(make_song(track_id, "pop") for track_id in "abc"),
        make_song("c", "rock"),
        make_song("a", "jazz"),
    ]
    # Play counts 0, 1, 3 have pairwise differences 1, 3, 2, each counted twice: Gini = 12 / (2 * 3 * 4).
    assert_rows(
        report(catalog_coverage, plays=plays("b") + plays("c", 3), songs=songs),
        [("pop", 3, 1, 4, 0.5), ("rock", 1, 0, 3, 0.0), ("jazz", 1, 1, 0, None)],
    )


def test_peak_concurrency_can_carry_over_from_previous_hour(report):
    # The last play starts exactly when the first one ends.
    rows = plays("a", minutes=50) + plays("a", minutes=55) + plays("a", minutes=70)
    assert_rows(
        report(
            peak_concurrent_plays, plays=rows, songs=[make_song("a", "pop", minutes=20)]
        ),
        [
            (MONDAY, 2, 2, at("2025-03-03 00:55")),
            (at("2025-03-03 01:00"), 1, 2, at("2025-03-03 01:00")),
        ],
    )


def test_invalid_responses_use_fallback_payload(report):
    valid_body = '{"number": 5, "people": [{"craft": "Skiff"}]}'
    invalid_bodies = [
        None,
        valid_body[:-1],
        f"[{valid_body}]",
        valid_body.replace("5", "5.0"),
        valid_body.replace("5", '"5"'),
        valid_body.replace("5", str(2**63)),
        '{"number": 5}',
        '{"people": []}',
        '{"number": 5, "people": {}}',
        '{"number": 5, "people": ["Solo"]}',
    ]
    responses = [
        (399, valid_body),
        (400, valid_body),
        (None, valid_body),
        *((200, body) for body in invalid_bodies),
    ]
    fallback_crew = [
        {"craft": f"Station {'AB'[n > 9]}", "name": f"Crew {n}"} for n in range(1, 13)
    ]
    expected = [(0, False, 5, [{"craft": "Skiff", "name": None}])]
    expected += [
        (response_id, True, 12, fallback_crew)
        for response_id in range(1, len(responses))
    ]
    rows = [
        (response_id, MONDAY, *response)
        for response_id, response in enumerate(responses)
    ]
    assert_rows(report(crew_payload_fields, crew_responses=rows), expected)

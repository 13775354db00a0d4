from playtally.catalog.groups import (
    find_collaboration_groups,
    group_duplicate_recordings,
)
from tests.support import assert_rows, table


def test_counts_collaborators_on_large_credits_without_pair_explosion(spark):
    artists = [f"singer {n:05}" for n in range(20_000)]
    credits = [";".join([*artists, guest]) for guest in ("alto", "bass")]
    credits += ["alto;tenor", "solo", None]
    size = len(artists) + 3
    counts = dict.fromkeys(artists, size - 2) | {
        "alto": size - 2,
        "bass": size - 3,
        "tenor": 1,
    }
    assert_rows(
        find_collaboration_groups(table(spark, "artists string", zip(credits))),
        [(name, "alto", size, count) for name, count in counts.items()]
        + [("solo", "solo", 1, 0)],
    )


def test_groups_same_artist_recordings_transitively_by_title_or_duration(spark):
    songs = [
        ("a", "Émile", "Intro", 1),
        ("b", " ÉMILE", "intro ", 2),
        ("c", "émile", "Intro (live)", 2),
        ("d", "Other", "Intro", 2),
        ("e", "Émile", " ", 0),
        ("f", "Émile", "", 0),
        ("g", None, "Intro", 1),
        ("h", None, "Intro", 1),
    ]
    result_df = group_duplicate_recordings(
        table(
            spark,
            "track_id string, artists string, track_name string, duration_ms long",
            songs,
        ),
        table(spark, "track_id string", zip(["a", "c", "c", "d", None])),
    )
    singletons = [(track, track, 1, int(track == "d")) for track in "defgh"]
    assert_rows(result_df, [(track, "a", 3, 3) for track in "abc"] + singletons)

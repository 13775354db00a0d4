"""Test artist name resolution. All names and misspellings are synthetic."""

import random
import unicodedata
from collections import Counter

from playtally.catalog import queries
from playtally.catalog.cleaning import explode_track_artists
from playtally.catalog.spellings import resolve_artists, resolve_track_artists
from playtally.sources.dataset import Dataset
from playtally.statements import load_statement
from tests.support import assert_rows, rows_of, run_sql, table

SONG_CREDITS_SCHEMA = "track_id string, artists string, album_name string"


def make_songs_df(spark, tracks_per_credit):
    rows = [
        (f"{name}{n}", name)
        for name, count in tracks_per_credit.items()
        for n in range(count)
    ]
    return table(spark, SONG_CREDITS_SCHEMA, [(*row, None) for row in rows])


def get_corrections(spark, tracks_per_credit):
    resolved = rows_of(resolve_artists(make_songs_df(spark, tracks_per_credit)))
    return {
        name: (target, match) for name, target, match, _ in resolved if name != target
    }


def test_case_whitespace_and_unicode_differences_resolve_as_variants(spark):
    name = "Zoë Straße"
    variants = [
        "ZOË STRASSE",
        unicodedata.normalize("NFD", name),
        "Zoë\N{NO-BREAK SPACE} Straße",
    ]
    corrections = get_corrections(
        spark, dict.fromkeys([name, *variants, None, " ; "], 1)
    )
    assert corrections == dict.fromkeys(variants, (name, "variant"))


def test_corrects_all_single_edit_typos(spark):
    name = "Marlowe Quintet"
    typos = ["Marlow Quintet", "Marloowe Quintet", "Marlowe Qxintet", "Marlowe Quintte"]
    typos += ["arlowe Quintet", "Marlowe Quintets", "MARLOW QUINTET"]
    corrections = get_corrections(spark, {name: 9, **dict.fromkeys(typos, 1)})
    assert corrections == dict.fromkeys(typos, (name, "misspelling"))


def test_long_names_are_compared_without_truncation(spark):
    name = "Orchestra " * 5000 + "North"
    corrections = get_corrections(
        spark, {name: 3, name[:-1]: 1, name[:-5] + "South": 1}
    )
    assert corrections == {name[:-1]: (name, "misspelling")}


def test_distinct_artists_are_not_merged(spark):
    frequent = {"Hanna Verlund": 9, "Hanno Verlund": 7}
    short = {"Ana": 9, "Ada": 1}
    numbered = {"Ensemble 41": 9, "Ensemble 42": 1, "Ensemble 4": 1, "Ensemble 14": 1}
    two_edits = {"Corvid Choir": 9, "Corvad Chair": 1}
    equally_rare = {"Mario Velund": 1, "Maria Velund": 1}
    assert (
        get_corrections(spark, frequent | short | numbered | two_edits | equally_rare)
        == {}
    )


def test_corrects_missing_accents_mojibake_and_short_name_typos(spark):
    canonical = {"Mélodie Trio": 2, "Zéphyr Élan": 2, "Orvalde": 40}
    assert get_corrections(
        spark, canonical | {"MÃ©lodie Trio": 1, "Zephyr Elan": 1, "Orvlde": 1}
    ) == {
        "MÃ©lodie Trio": ("Mélodie Trio", "variant"),
        "Zephyr Elan": ("Zéphyr Élan", "variant"),
        "Orvlde": ("Orvalde", "misspelling"),
    }


def test_similar_names_on_same_album_are_merged_unless_credited_together(spark):
    credits = [
        "Ilsa",
        "Ilsa",
        "Ilza",
        *["Maria Velund"] * 5,
        "Maria Velund;Mario Velund",
    ]
    songs = table(
        spark,
        SONG_CREDITS_SCHEMA,
        [(str(n), credit, "Dawn") for n, credit in enumerate(credits)],
    )
    corrected = resolve_artists(songs).filter("artist != resolved_artist")
    assert_rows(corrected.select("artist", "resolved_artist"), [("Ilza", "Ilsa")])


def corrupt_name(name, rng):
    pos = rng.choice(
        [pos for pos in range(len(name) - 1) if name[pos : pos + 2].isalpha()]
    )
    edits = ["", name[pos] * 2, rng.choice("aeiou")]
    typos = [name[:pos] + edit + name[pos + 1 :] for edit in edits]
    transposed = name[:pos] + name[pos + 1] + name[pos] + name[pos + 2 :]
    return rng.choice(
        [*typos, transposed, name.upper(), name.encode().decode("latin-1")]
    )


def test_precision_and_recall_on_corrupted_names(spark, data_root, record_property):
    catalogue = Dataset(spark, str(data_root / "sf0.1")).songs
    songs = catalogue.select("track_id", "artists", "album_name")
    albums = {credit: album for _, credit, album in sorted(rows_of(songs.dropna()))}
    track_counts = Counter(name for _, name in rows_of(explode_track_artists(songs)))
    rng = random.Random(3)
    names = [
        name
        for name in sorted(albums)
        if track_counts[name] >= 2 and name[:2].isalpha()
    ]
    ground_truth = {
        typo: name
        for name in names
        if (typo := corrupt_name(name, rng)) not in track_counts
    }
    # About half of the corrupted names share an album with the original artist.
    corrupted_rows = [
        (typo, typo, rng.choice([albums[name], None]))
        for typo, name in ground_truth.items()
    ]
    resolved = resolve_artists(
        songs.union(table(spark, SONG_CREDITS_SCHEMA, corrupted_rows))
    )
    mapping = dict(rows_of(resolved.select("artist", "resolved_artist")))
    spelling_counts = Counter(mapping.values())
    merged = [
        typo for typo in ground_truth if spelling_counts[mapping[typo.strip(" ")]] > 1
    ]
    true_positives = [
        typo
        for typo in merged
        if mapping[typo.strip(" ")] == mapping[ground_truth[typo]]
    ]
    record_property("precision", len(true_positives) / len(merged))
    record_property("recall", len(true_positives) / len(ground_truth))
    assert len(true_positives) > 0.98 * len(merged) and len(true_positives) > 0.9 * len(
        ground_truth
    )


def test_track_artists_are_deduplicated_across_spellings(spark):
    songs = table(
        spark, SONG_CREDITS_SCHEMA, [("t", "Ann;ANN", None), ("u", "Ann", None)]
    )
    assert_rows(resolve_track_artists(songs), [("t", "Ann"), ("u", "Ann")])


def test_every_name_resolves_to_a_canonical_name(spark, data_dir):
    resolved = rows_of(queries.resolve_artist_names(spark, data_dir))
    names = (
        run_sql(load_statement("credited_artists"), data_dir)["artist"]
        .unique()
        .to_pylist()
    )
    assert sorted(row[0] for row in resolved) == sorted(names)
    mapping = {name: target for name, target, _, _ in resolved}
    assert all(mapping[target] == target for target in mapping.values())

    raw_kpis = rows_of(queries.artist_kpis(spark, data_dir))
    resolved_counts = {
        row[0]: row[1] for row in rows_of(queries.resolved_artist_kpis(spark, data_dir))
    }
    assert resolved_counts.keys() == {mapping[row[0]] for row in raw_kpis}
    for artist, play_count in resolved_counts.items():
        raw_counts = [row[1] for row in raw_kpis if mapping[row[0]] == artist]
        assert max(raw_counts) <= play_count <= sum(raw_counts)

"""Entity resolution for artist names: map each spelling in the catalog to a canonical name.

Names that differ only in case, whitespace, accents or encoding share a normalized *form*. A rare
form at edit distance 1 from a more frequent form is treated as a misspelling of it.
"""

import re
import unicodedata
from contextlib import suppress

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    md5,
    pandas_udf,
    sequence,
    struct,
    substr,
    substring,
    unhex,
    when,
    xxhash64,
)

from playtally.catalog.cleaning import split_artist_names, explode_track_artists
from playtally.functions.columns import pushdown_barrier
from playtally.operators.counting import count_by_keys
from playtally.operators.joins import skew_safe_join
from playtally.schemas import STRING, build_schema
from playtally.workspace import materialize

# Minimum track count ratio of a name to its misspelling. A single-track misspelling uses 2 instead.
MIN_FREQUENCY_RATIO = 3
# Short names are often one edit from an unrelated artist's, so the required ratio is multiplied by
# MIN_FREQUENCY_RATIO for each character below this length.
DISTINCTIVE_LENGTH = 8

_NORMAL_FORMS_SCHEMA = build_schema(composed=STRING, form=STRING)
_LATIN_ACCENTS = re.compile(r"(?<=[a-z])[\u0300-\u036F]+")
_BLOCK_SIZE = 64


def _fix_mojibake(name: str) -> str:
    """Repair `name` if it is UTF-8 that was wrongly decoded as cp1252 or Latin-1."""
    for encoding in ("cp1252", "latin-1"):
        with suppress(UnicodeError):
            return name.encode(encoding).decode()
    return name


def _normalize_names(names: pd.Series) -> pd.DataFrame:
    composed = names.map(_fix_mojibake).str.normalize("NFKC").str.split().str.join(" ")
    decomposed = composed.str.casefold().str.normalize("NFKD")
    form = decomposed.str.replace(_LATIN_ACCENTS, "", regex=True).str.normalize("NFC")
    return pd.DataFrame({"composed": composed, "form": form})


def _build_edit_patterns(forms: DataFrame) -> DataFrame:
    """Return (`standing`, `pattern`) rows; two forms share a pattern hash iff one edit apart.

    Replacing a character with a wildcard matches substitutions, and also matches deletions through
    the shorter form's inserted wildcard. Sorting two adjacent characters matches transpositions.
    Digits are never edited, because they distinguish artists with numbered names. The prefix and
    suffix around each block of positions are hashed only once.
    """
    start = col("start")
    prefix_hash = col("head")
    block_text = col("near")

    def hash_edits_at(pos: Column) -> Column:
        char = substring(block_text, pos + 1, 1)
        next_char = substring(block_text, pos + 2, 1)
        prefix = (prefix_hash, left(block_text, pos))
        sorted_pair = (least(char, next_char), greatest(char, next_char))
        insertion = xxhash64(
            *prefix,
            substring(block_text, pos + 1, _BLOCK_SIZE + 1 - pos),
            "longer_tail"
        )
        substitution = xxhash64(*prefix, substr(block_text, pos + 2), "tail")
        transposition = xxhash64(
            *prefix, *sorted_pair, substr(block_text, pos + 3), "tail"
        )
        can_edit = char.rlike(r"\P{Nd}")
        can_transpose = can_edit & next_char.rlike(r"\P{Nd}")
        return array(
            insertion, when(can_edit, substitution), when(can_transpose, transposition)
        )

    block_starts = sequence(lit(0), length("form"), lit(_BLOCK_SIZE))
    block_columns = pushdown_barrier(
        head=xxhash64(left("form", start)),
        near=substring("form", start + 1, _BLOCK_SIZE + 2),
        tail=xxhash64(substr("form", start + _BLOCK_SIZE + 3)),
        longer_tail=xxhash64(substr("form", start + _BLOCK_SIZE + 2)),
    )
    positions = sequence(lit(0), least(length(block_text), lit(_BLOCK_SIZE - 1)))
    return (
        forms.withColumn("start", explode(block_starts))
        .select("standing", block_columns)
        .withColumn("at", explode(positions))
        .select("standing", explode(hash_edits_at(col("at"))).alias("pattern"))
        .dropna()
    )


def _filter_by_shared_album(candidates: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the candidates that share an album with their `target`.

    `shares_album` is true only if the two never appear in the same credit on those albums.
    """
    albums = listings.groupBy("digest", "album_name").agg(
        collect_set("credit").alias("credits")
    )
    candidate_albums = skew_safe_join(
        albums, candidates.select("digest", "target"), "digest"
    )
    shared_albums = skew_safe_join(
        candidate_albums,
        albums.toDF("target", "album_name", "theirs"),
        ["target", "album_name"],
    )
    return shared_albums.groupBy("digest").agg(
        (~bool_or(arrays_overlap("credits", "theirs"))).alias("shares_album")
    )


def _find_spelling_corrections(forms: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the `corrected` spelling for each misspelled `form`.

    Only the top-ranked form per pattern is a target, which avoids comparing similar names pairwise.
    """
    form = col("form")
    # Each form explodes into three patterns per character, so shuffle its hash instead of its text.
    form_hash = unhex(md5(form)).alias("digest")
    rank_key = struct("tracks", length(form).alias("length"), form_hash).alias(
        "standing"
    )
    patterns = _build_edit_patterns(materialize(forms.select(form, rank_key)))
    # Nearly all patterns belong to a single form, and a simple count is enough to prune them.
    shared_patterns = count_by_keys(patterns, ["pattern"], "forms").where(
        col("forms") > 1
    )
    pattern_matches = materialize(
        skew_safe_join(patterns, shared_patterns, "pattern", "left_semi")
    )
    best_per_pattern = pattern_matches.groupBy("pattern").agg(
        F.max("standing").alias("best")
    )
    candidates = materialize(
        skew_safe_join(pattern_matches, best_per_pattern, "pattern")
        .groupBy("standing")
        .agg(F.max("best").alias("best"))
        .where(col("best") != col("standing"))
        .select("*", "standing.digest", col("best.digest").alias("target"))
    )
    candidate_tracks = col("standing.tracks")
    target_tracks = col("best.tracks")
    length_penalty = greatest(DISTINCTIVE_LENGTH - col("best.length"), lit(0))
    min_target_tracks = when(candidate_tracks == 1, 2).otherwise(
        candidate_tracks * MIN_FREQUENCY_RATIO
    ) * F.pow(lit(MIN_FREQUENCY_RATIO), length_penalty)
    # Shared-album evidence, for or against a match, overrides the frequency ratio.
    misspellings = (
        candidates.join(
            _filter_by_shared_album(candidates, listings.select("*", form_hash)),
            "digest",
            "left",
        )
        .where(coalesce("shares_album", target_tracks >= min_target_tracks))
        .select("digest", "target")
    )
    # Corrections are not applied transitively, since a chain could merge different artists.
    spellings = forms.select(form, form_hash, "spelling")
    valid_spellings = spellings.join(misspellings, "digest", "left_anti").select(
        "digest", "spelling"
    )
    corrected = skew_safe_join(
        spellings.join(misspellings, "digest"),
        valid_spellings.toDF("target", "corrected"),
        "target",
    )
    return corrected.select(form, "corrected")


def resolve_artists(songs: DataFrame) -> DataFrame:
    """Return each credited `artist` with its `resolved_artist`, `match` type and track count.

    `match` is `same`, `variant` (another spelling of the same form) or `misspelling`. A form's
    canonical spelling is the one on the most tracks. Ties prefer a composed (NFKC) spelling, then
    one that is not all uppercase.
    """
    artist = col("artist")
    normalize_udf = pandas_udf(_normalize_names, _NORMAL_FORMS_SCHEMA)
    track_counts = count_by_keys(
        explode_track_artists(songs), ["artist"], "track_count"
    )
    names = materialize(
        track_counts.withColumn("normal", normalize_udf(artist)).select(
            "*", "normal.form"
        )
    )
    sort_key = struct(
        -col("track_count"),
        artist != col("normal.composed"),
        ~artist.rlike(r"\p{Ll}"),
        artist,
    )
    forms = materialize(
        names.groupBy("form").agg(
            F.sum("track_count").alias("tracks"),
            F.min(sort_key)["artist"].alias("spelling"),
        )
    )
    match_type = (
        when(col("corrected").isNotNull(), "misspelling")
        .when(col("spelling") != artist, "variant")
        .otherwise("same")
    )
    credited_artist = explode(split_artist_names("artists")).alias("artist")
    credits = songs.select(
        "album_name", "artists", pushdown_barrier(credit=xxhash64("artists"))
    )
    listings = skew_safe_join(
        credits.select("album_name", "credit", credited_artist), names, "artist"
    )
    return skew_safe_join(
        names,
        forms.join(_find_spelling_corrections(forms, listings), "form", "left"),
        "form",
    ).select(
        artist,
        coalesce("corrected", "spelling").alias("resolved_artist"),
        match_type.alias("match"),
        "track_count",
    )


def resolve_track_artists(songs: DataFrame) -> DataFrame:
    """Return distinct track-artist pairs like `explode_track_artists`, using canonical names."""
    resolved = skew_safe_join(
        explode_track_artists(songs), resolve_artists(songs), "artist"
    )
    return resolved.select(
        "track_id", col("resolved_artist").alias("artist")
    ).distinct()

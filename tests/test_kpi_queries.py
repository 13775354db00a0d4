import pytest

from playtally.kpis import queries
from playtally.statements import load_statement
from tests.support import assert_matches_sql, rows_of

EXACT_QUERIES = [
    queries.enrich_plays,
    queries.enrich_plays_indexed,
    queries.join_songs,
    queries.join_users,
    queries.join_named_keys,
    queries.join_null_safe,
    queries.preview_enriched_plays,
    queries.ordered_page,
    queries.genre_kpis,
    queries.hourly_kpis,
    queries.kpi_metrics,
    queries.daily_genre_kpis,
    queries.deduplicated_genre_kpis,
    queries.top_tracks_per_genre,
    queries.top_artists_per_hour,
    queries.weekly_country_charts,
    queries.kpi_cube,
    queries.genre_hour_matrix,
    queries.genre_volume_alerts,
]


def test_duration_quantiles_match_nearest_rank(spark, data_dir):
    result = queries.approx_duration_quantiles(spark, data_dir)
    assert_matches_sql(result, load_statement("duration_quantiles"), data_dir)


@pytest.mark.parametrize("query", [queries.genre_kpis, queries.hourly_kpis])
def test_kpis_are_sorted_by_key(spark, awkward, query):
    keys = [row[0] for row in rows_of(query(spark, awkward))]
    assert len(keys) > 3 and keys == sorted(keys)

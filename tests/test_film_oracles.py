"""Film queries against DuckDB statements of what they return, on the regular and the odd tables."""

import os

import pytest

from cairn.plans import films
from cairn.plans.films_sql import ORACLES
from tests.compare import as_bag, duck, rows_of_duck, rows_of_spark

JOBS = {
    "map_genres": films.map_genres_job,
    "mapped_passthrough": films.mapped_passthrough_job,
    "genres_by_decade": films.genres_by_decade_job,
    "top_genre_by_decade": films.top_genre_by_decade_job,
    "top_popular_films": films.top_popular_films_job,
    "language_counts": films.language_counts_job,
    "release_trends": films.release_trends_job,
    "preview_films": films.preview_films_job,
    "genre_share_by_decade": films.genre_share_by_decade_job,
    "films_by_era": films.films_by_era_job,
    "busiest_periods": films.busiest_periods_job,
    "decade_growth": films.decade_growth_job,
    "genre_decade_growth": films.genre_decade_growth_job,
    "top_genres_all_time": films.top_genres_all_time_job,
    "top_genre_decade_matrix": films.top_genre_decade_matrix_job,
    "top_languages": films.top_languages_job,
    "language_share": films.language_share_job,
    "distinct_language_total": films.distinct_language_total_job,
    "report_headline_figures": films.report_headline_figures_job,
    "theme_words_by_decade": films.theme_words_by_decade_job,
    "extractive_overview_summary": films.extractive_overview_summary_job,
}

ORDERED = {"genres_by_decade", "top_genre_by_decade", "top_popular_films", "release_trends", "preview_films",
           "decade_growth", "top_genres_all_time", "top_languages"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_oracle(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    got = JOBS[name](spark, tables)
    want = rows_of_duck(duck(tables), ORACLES[name])
    rows = rows_of_spark(got)
    if name in ORDERED:
        assert rows == want
    else:
        assert as_bag(rows) == as_bag(want)

"""Laws of the queries whose exact output is open (samples and summaries) and of the table profile."""

import os

import pytest

from cairn.plans import feedback, films, lake
from cairn.plans.films_sql import DATED
from tests.compare import duck

ELIGIBLE_PER_DECADE = f"""WITH {DATED}
SELECT CAST(floor(year(rd) / 10) * 10 AS BIGINT) AS decade, count(*) FROM dated
WHERE rd IS NOT NULL AND overview IS NOT NULL GROUP BY 1"""

ELIGIBLE_PER_STORE = """SELECT store_id, count(*) FROM (SELECT DISTINCT * FROM feedback)
WHERE source = 'store' AND comment IS NOT NULL AND regexp_replace(comment, '^\\s+|\\s+$', '', 'g') <> ''
GROUP BY 1"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_sizes_and_membership(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    eligible = dict(duck(tables).execute(ELIGIBLE_PER_DECADE).fetchall())
    sample = films.sample_films_per_decade_job(spark, tables)
    counts = {r[0]: r[1] for r in sample.groupBy("decade").count().collect()}
    assert counts == {d: min(100, n) for d, n in eligible.items()}
    ids = {r[0] for r in duck(tables).execute("SELECT id FROM films WHERE overview IS NOT NULL").fetchall()}
    assert {r.id for r in sample.collect()} <= ids
    shuffled = films.sample_films_per_decade(films.read_films(spark, tables).repartition(9).orderBy("title"))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, sample.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_themes_by_decade_sizes(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    eligible = dict(duck(tables).execute(ELIGIBLE_PER_DECADE).fetchall())
    rows = films.themes_by_decade_job(spark, tables).collect()
    assert [r.decade for r in rows] == sorted(eligible)
    assert {r.decade: r.num_films for r in rows} == {d: min(100, n) for d, n in eligible.items()}
    assert all(r.decade_themes_summary is not None for r in rows)
    evolution = films.theme_evolution_job(spark, tables).collect()
    assert len(evolution) == 1 and evolution[0][0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feedback_summary_sizes(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    eligible = dict(duck(tables).execute(ELIGIBLE_PER_STORE).fetchall())
    rows = feedback.feedback_summary_by_store_job(spark, tables).collect()
    assert {r.store_id: r.num_comments for r in rows} == {s: min(100, n) for s, n in eligible.items()}
    assert all(r.summary is not None for r in rows)


def test_film_theme_summaries_cover_every_usable_film(spark, data_root):
    tables = os.path.join(data_root, "odd")
    usable = duck(tables).execute(f"WITH {DATED} SELECT count(*) FROM dated WHERE rd IS NOT NULL "
                                  "AND overview IS NOT NULL").fetchone()[0]
    rows = films.summarize_film_themes_job(spark, tables).collect()
    assert len(rows) == usable and all(r.theme_summary is not None for r in rows)


def test_profile_matches_stored_schemas(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = lake.profile_tables_job(spark, tables).collect()
    con = duck(tables)
    for name in lake.RAW_TABLES:
        got = sorted((r.position, r.column_name) for r in rows if r.table_name == name)
        want = [(i + 1, c[0]) for i, c in enumerate(con.execute(f"DESCRIBE {name}").fetchall())]
        assert got == want
        count = con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        assert {r.row_count for r in rows if r.table_name == name} == {count}
    assert not any(r.name_clash for r in rows) and not any(r.is_empty for r in rows)
    assert {r.data_type for r in rows} <= {"string", "bigint", "int", "double", "timestamp"}

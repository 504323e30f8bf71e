"""DuckDB SQL stating what the film queries return, over the raw ``films``,
``genres`` and ``languages`` tables. The tests run each statement and compare
it with the Spark job."""

_TRIM = r"regexp_replace(release_date, '^\s+|\s+$', '', 'g')"

# Films with the release text read as a date (NULL unless a real Y-M-D day).
DATED = f"""dated AS (
  SELECT *, CASE WHEN regexp_matches({_TRIM}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
                 THEN try_cast({_TRIM} AS DATE) END AS rd
  FROM films)"""

MAPPED = f"""{DATED},
ids AS (
  SELECT overview, rd AS release_date, original_title,
         CASE WHEN genre_ids IS NULL OR genre_ids = '' THEN NULL ELSE
           list_filter(list_transform(list_filter(string_split(regexp_replace(genre_ids, '[^0-9,]', '', 'g'), ','),
                                                  lambda s: s <> ''),
                                      lambda s: try_cast(s AS BIGINT)),
                       lambda x: x IS NOT NULL) END AS genre_ids
  FROM dated WHERE rd IS NOT NULL AND overview IS NOT NULL),
g AS (SELECT id, list(name ORDER BY name) AS names FROM genres WHERE id IS NOT NULL GROUP BY id),
m AS (SELECT map(list(id ORDER BY id), list(names ORDER BY id)) AS mp FROM g),
mapped AS (
  SELECT overview, release_date, original_title, genre_ids,
         coalesce(flatten(list_transform(genre_ids, lambda x: coalesce(m.mp[x], [NULL::VARCHAR]))), []::VARCHAR[])
           AS genre_name
  FROM ids, m)"""

RANKED = f"""{MAPPED},
ex AS (SELECT CAST(floor(year(release_date) / 10) * 10 AS BIGINT) AS decade, original_title,
              unnest(list_filter(genre_name, lambda x: x IS NOT NULL)) AS genre_name FROM mapped),
cnt AS (SELECT decade, genre_name, count(DISTINCT original_title) AS film_count FROM ex GROUP BY decade, genre_name),
ranked AS (SELECT decade, genre_name, CAST(film_count AS BIGINT) AS film_count,
                  CAST(row_number() OVER (PARTITION BY decade ORDER BY film_count DESC, genre_name) AS INT) AS genre_rank
           FROM cnt)"""

TRENDS_BODY = """d AS (SELECT rd FROM dated WHERE rd IS NOT NULL),
trends AS (
  SELECT year(rd)::BIGINT AS period, count(*)::BIGINT AS count, 'year' AS type FROM d GROUP BY 1
  UNION ALL
  SELECT CAST(floor(year(rd) / 10) * 10 AS BIGINT), count(*)::BIGINT, 'decade' FROM d GROUP BY 1
  UNION ALL
  SELECT month(rd)::BIGINT, count(*)::BIGINT, 'month' FROM d GROUP BY 1)"""

# Dated film rows per year, decade and month, as (period, count, type).
TRENDS = f"{DATED},\n{TRENDS_BODY}"

LANGUAGE_COUNTS_CTE = """lc AS (
  SELECT l.english AS language, count(DISTINCT f.id)::BIGINT AS film_count
  FROM films f JOIN languages l ON f.original_language = l.alpha2
  GROUP BY l.english)"""

MAP_GENRES = f"WITH {MAPPED} SELECT * FROM mapped"

MAPPED_PASSTHROUGH = MAP_GENRES

GENRES_BY_DECADE = f"WITH {RANKED} SELECT * FROM ranked ORDER BY decade, genre_rank"

TOP_GENRE_BY_DECADE = f"WITH {RANKED} SELECT * FROM ranked WHERE genre_rank = 1 ORDER BY decade"

TOP_POPULAR_FILMS = f"""WITH {DATED},
c AS (SELECT *, CASE WHEN year(rd) BETWEEN 1900 AND 1999 THEN '20th'
                     WHEN year(rd) BETWEEN 2000 AND 2025 THEN '21st' END AS century FROM dated WHERE rd IS NOT NULL),
r AS (SELECT title, overview, century,
             CAST(row_number() OVER (PARTITION BY century ORDER BY popularity DESC NULLS LAST, id,
                                     title NULLS LAST, overview NULLS LAST) AS INT) AS film_rank
      FROM c WHERE century IS NOT NULL)
SELECT * FROM r WHERE film_rank <= 10 ORDER BY century, film_rank"""

LANGUAGE_COUNTS = f"WITH {LANGUAGE_COUNTS_CTE} SELECT * FROM lc ORDER BY film_count DESC, language"

RELEASE_TRENDS = f"""WITH {TRENDS}
SELECT * FROM trends ORDER BY CASE type WHEN 'year' THEN 0 WHEN 'decade' THEN 1 ELSE 2 END, period"""

PREVIEW_FILMS = """SELECT * FROM films
ORDER BY id, popularity DESC NULLS LAST, title NULLS LAST, overview NULLS LAST, release_date NULLS LAST LIMIT 5"""

GENRE_SHARE_BY_DECADE = f"""WITH {RANKED}
SELECT decade, genre_name, film_count,
       round(100.0 * film_count / sum(film_count) OVER (PARTITION BY decade), 1)::DOUBLE AS share_pct
FROM ranked"""

FILMS_BY_ERA = f"""WITH {DATED},
eras(era, lo, hi) AS (VALUES ('1882-1960', 1882, 1960), ('1961-1980', 1961, 1980), ('1981-1995', 1981, 1995),
                             ('1996-2010', 1996, 2010), ('2011-2021', 2011, 2021))
SELECT e.era, count(DISTINCT d.id)::BIGINT AS films
FROM eras e LEFT JOIN dated d ON d.rd IS NOT NULL AND year(d.rd) BETWEEN e.lo AND e.hi
GROUP BY e.era"""

BUSIEST_PERIODS = f"""WITH {TRENDS},
r AS (SELECT *, row_number() OVER (PARTITION BY type ORDER BY count DESC, period) AS hi,
                row_number() OVER (PARTITION BY type ORDER BY count, period) AS lo FROM trends)
SELECT type, 'busiest' AS extreme, period, count FROM r WHERE hi = 1
UNION ALL
SELECT type, 'quietest', period, count FROM r WHERE lo = 1"""

DECADE_GROWTH = f"""WITH {TRENDS},
dc AS (SELECT period AS decade, count AS films FROM trends WHERE type = 'decade')
SELECT a.decade, a.films, b.films AS previous_films, a.films / b.films::DOUBLE AS growth
FROM dc a LEFT JOIN dc b ON b.decade = a.decade - 10 ORDER BY a.decade"""

GENRE_DECADE_GROWTH = f"""WITH {RANKED}
SELECT a.genre_name, a.decade, a.film_count, b.film_count AS previous_count,
       a.film_count / b.film_count::DOUBLE AS growth
FROM ranked a LEFT JOIN ranked b ON b.genre_name = a.genre_name AND b.decade = a.decade - 10"""

TOP_GENRES_ALL_TIME = f"""WITH {RANKED},
t AS (SELECT genre_name, sum(film_count)::BIGINT AS total_films FROM ranked GROUP BY genre_name),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_films DESC, genre_name) AS INT) AS genre_rank, genre_name, total_films
      FROM t)
SELECT * FROM r WHERE genre_rank <= 5 ORDER BY genre_rank"""

TOP_GENRE_DECADE_MATRIX = f"""WITH {RANKED},
t AS (SELECT genre_name, sum(film_count) AS total FROM ranked GROUP BY genre_name),
k AS (SELECT genre_name FROM t ORDER BY total DESC, genre_name LIMIT 5),
dec AS (SELECT DISTINCT decade FROM ranked)
SELECT dec.decade, k.genre_name, coalesce(r.film_count, 0)::BIGINT AS film_count
FROM dec CROSS JOIN k LEFT JOIN ranked r ON r.decade = dec.decade AND r.genre_name = k.genre_name
ORDER BY dec.decade, k.genre_name"""

TOP_LANGUAGES = f"""WITH {LANGUAGE_COUNTS_CTE},
r AS (SELECT CAST(row_number() OVER (ORDER BY film_count DESC, language) AS INT) AS language_rank, language, film_count
      FROM lc)
SELECT * FROM r WHERE language_rank <= 12 ORDER BY language_rank"""

LANGUAGE_SHARE = f"""WITH {LANGUAGE_COUNTS_CTE},
r AS (SELECT *, row_number() OVER (ORDER BY film_count DESC, language) AS rk FROM lc)
SELECT language, film_count,
       round(100.0 * film_count / sum(film_count) OVER (), 1)::DOUBLE AS share_all,
       CASE WHEN rk <= 12 THEN round(100.0 * film_count / sum(CASE WHEN rk <= 12 THEN film_count END) OVER (), 1)::DOUBLE
       END AS share_top12
FROM r"""

DISTINCT_LANGUAGE_TOTAL = """SELECT count(DISTINCT l.english)::BIGINT AS languages
FROM languages l WHERE l.alpha2 IN (SELECT original_language FROM films)"""

REPORT_HEADLINE_FIGURES = f"""WITH {RANKED}, {TRENDS_BODY},
best_decade AS (SELECT period, count FROM trends WHERE type = 'decade' ORDER BY count DESC, period LIMIT 1),
best_year AS (SELECT period, count FROM trends WHERE type = 'year' ORDER BY count DESC, period LIMIT 1)
SELECT 'dated_films' AS figure, (SELECT sum(count) FROM trends WHERE type = 'year')::BIGINT AS value
UNION ALL SELECT 'largest_decade', period FROM best_decade
UNION ALL SELECT 'largest_decade_films', count FROM best_decade
UNION ALL SELECT 'largest_year', period FROM best_year
UNION ALL SELECT 'largest_year_films', count FROM best_year
UNION ALL SELECT 'languages', (SELECT count(DISTINCT l.english) FROM languages l
                               WHERE l.alpha2 IN (SELECT original_language FROM films))::BIGINT
UNION ALL SELECT 'top_genre_all_time_films', (SELECT max(t) FROM (SELECT sum(film_count) AS t FROM ranked
                                                                   GROUP BY genre_name))::BIGINT"""

# Two most representative sentences per overview, by word frequency within the overview.
EXTRACTIVE_OVERVIEW_SUMMARY = r"""WITH f AS (SELECT row_number() OVER () AS rid, id, overview FROM films),
s AS (SELECT rid, list_filter(list_transform(regexp_extract_all(overview, '[^.!?\n]+[.!?]?'),
                                             lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                              lambda x: x <> '') AS sents
      FROM f),
w AS (SELECT rid, lower(unnest(regexp_extract_all(overview, '\p{L}{4,}'))) AS word FROM f),
wc AS (SELECT rid, word, count(*) AS c FROM w GROUP BY rid, word),
se AS (SELECT rid, unnest(sents) AS sent, unnest(generate_series(1, len(sents))) AS pos FROM s),
sw AS (SELECT rid, pos, lower(unnest(regexp_extract_all(sent, '\p{L}{4,}'))) AS word FROM se),
sc AS (SELECT sw.rid, sw.pos, sum(wc.c) AS score FROM sw JOIN wc ON sw.rid = wc.rid AND sw.word = wc.word
       GROUP BY sw.rid, sw.pos),
ranked AS (SELECT se.rid, se.pos, se.sent,
                  row_number() OVER (PARTITION BY se.rid ORDER BY coalesce(sc.score, 0) DESC, se.pos) AS r
           FROM se LEFT JOIN sc ON sc.rid = se.rid AND sc.pos = se.pos),
best AS (SELECT rid, string_agg(sent, ' ' ORDER BY pos) AS summary FROM ranked WHERE r <= 2 GROUP BY rid)
SELECT f.id, CASE WHEN f.overview IS NULL THEN NULL ELSE coalesce(best.summary, '') END AS overview_summary
FROM f LEFT JOIN best ON best.rid = f.rid"""

THEME_WORDS_BY_DECADE = rf"""WITH {DATED},
told AS (SELECT id, CAST(floor(year(rd) / 10) * 10 AS BIGINT) AS decade, overview
         FROM dated WHERE rd IS NOT NULL AND regexp_matches(overview, '\S')),
words AS (SELECT DISTINCT id, decade, lower(unnest(regexp_extract_all(overview, '\p{{L}}{{4,}}'))) AS word FROM told),
t AS (SELECT decade, count(DISTINCT id) AS total FROM told GROUP BY decade),
n AS (SELECT decade, word, count(*) AS films FROM words GROUP BY decade, word),
w AS (SELECT word, sum(films) AS everywhere FROM n GROUP BY word),
x AS (SELECT n.*, total, everywhere - films AS elsewhere, (SELECT sum(total) FROM t) - total AS others
      FROM n JOIN t USING (decade) JOIN w USING (word)),
r AS (SELECT *, CASE WHEN others > 0 THEN films * others - elsewhere * total ELSE films END AS lead FROM x),
k AS (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY lead DESC, word) AS word_rank FROM r WHERE lead > 0)
SELECT decade, CAST(word_rank AS INT) AS word_rank, word, films, films / total AS share,
       CASE WHEN others > 0 THEN CAST(elsewhere AS DOUBLE) / CAST(others AS DOUBLE) ELSE 0.0::DOUBLE END AS other_share
FROM k WHERE word_rank <= 20"""

ORACLES = {
    "map_genres": MAP_GENRES,
    "mapped_passthrough": MAPPED_PASSTHROUGH,
    "genres_by_decade": GENRES_BY_DECADE,
    "top_genre_by_decade": TOP_GENRE_BY_DECADE,
    "top_popular_films": TOP_POPULAR_FILMS,
    "language_counts": LANGUAGE_COUNTS,
    "release_trends": RELEASE_TRENDS,
    "preview_films": PREVIEW_FILMS,
    "genre_share_by_decade": GENRE_SHARE_BY_DECADE,
    "films_by_era": FILMS_BY_ERA,
    "busiest_periods": BUSIEST_PERIODS,
    "decade_growth": DECADE_GROWTH,
    "genre_decade_growth": GENRE_DECADE_GROWTH,
    "top_genres_all_time": TOP_GENRES_ALL_TIME,
    "top_genre_decade_matrix": TOP_GENRE_DECADE_MATRIX,
    "top_languages": TOP_LANGUAGES,
    "language_share": LANGUAGE_SHARE,
    "distinct_language_total": DISTINCT_LANGUAGE_TOTAL,
    "report_headline_figures": REPORT_HEADLINE_FIGURES,
    "theme_words_by_decade": THEME_WORDS_BY_DECADE,
    "extractive_overview_summary": EXTRACTIVE_OVERVIEW_SUMMARY,
}

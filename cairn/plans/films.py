"""Film catalogue analytics: genre decoding, decade rankings, popular films,
language counts, release trends, theme summaries and the report figures.

Transforms take DataFrames; the ``*_job(spark, tables_dir)`` functions read the
raw ``films``, ``genres`` and ``languages`` Parquet tables from a folder and
return the result. Release dates are text: a film is *dated* when its text is a
real ``Y-M-D`` day (see ``cairn.functions.dates``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from cairn.functions.dates import decade, parse_ymd_date
from cairn.functions.lists import parse_id_list
from cairn.operators import quality as Q
from cairn.operators.aggregates import count_distinct_by, period_counts
from cairn.operators.lookup import bounded_broadcast, explode_non_null, lookup_array
from cairn.operators.ranking import rank_within, top_k, top_n_per_group
from cairn.operators.summarize import Model, summarize_all, summarize_groups
from cairn.operators.tables import conform_schema
from cairn.operators.trends import (count_by_range, distinct_total, label_ranges, peak_periods, period_growth,
                                    share_pct, top_categories, top_category_series)
from cairn.session import table_path
from cairn.sources.tables import materialize, materialize_many

MAPPED_SCHEMA = StructType([
    StructField("overview", StringType()),
    StructField("release_date", DateType()),
    StructField("original_title", StringType()),
    StructField("genre_ids", ArrayType(LongType())),
    StructField("genre_name", ArrayType(StringType())),
])

# Centuries of the popular-films list, inclusive years.
CENTURIES = [("20th", 1900, 1999), ("21st", 2000, 2025)]
# Named eras of the film report, inclusive release years.
ERAS = [("1882-1960", 1882, 1960), ("1961-1980", 1961, 1980), ("1981-1995", 1981, 1995),
        ("1996-2010", 1996, 2010), ("2011-2021", 2011, 2021)]
SAMPLE_SIZE = 100
SUMMARY_CHARS = 9000
OVERVIEW_PROMPT = "Name the main themes of the film with this plot in one sentence:\n"
DECADE_PROMPT = "These are the themes of films from one decade. Describe what they have in common:\n"
EVOLUTION_PROMPT = "These texts describe film themes decade by decade. Describe how the themes changed over time:\n"
DEFAULT_SEED = 42


def read_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "films"))


def read_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "genres"))


def read_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "languages"))


def dated_films(films: DataFrame) -> DataFrame:
    """Films rows with a real release date, ``release_date`` read as a date."""
    return (films.withColumn("release_date", parse_ymd_date("release_date"))
            .where(F.col("release_date").isNotNull()))


# --- transforms -------------------------------------------------------------------------------

def map_genres(films: DataFrame, genres: DataFrame) -> DataFrame:
    """Dated films with an overview, genre-id text parsed to ids and mapped to names.

    Gives ``(overview, release_date, original_title, genre_ids, genre_name)``;
    the film id is dropped and repeated rows stay.
    """
    usable = dated_films(films.where(F.col("overview").isNotNull()))
    parsed = usable.withColumn("genre_ids", parse_id_list("genre_ids"))
    mapped = lookup_array(parsed, "genre_ids", genres, "id", "name", "genre_name")
    return conform_schema(mapped, MAPPED_SCHEMA)


def genres_by_decade(mapped: DataFrame) -> DataFrame:
    """Distinct original titles per decade and genre name, ranked within the decade.

    Gives ``(decade, genre_name, film_count, genre_rank)`` sorted by decade and rank;
    ties in count go to the smaller name.
    """
    listed = explode_non_null(mapped.select(decade("release_date").alias("decade"), "original_title", "genre_name"),
                              "genre_name", "_genre").drop("genre_name").withColumnRenamed("_genre", "genre_name")
    counts = count_distinct_by(listed, ["decade", "genre_name"], "original_title", "film_count")
    ranked = rank_within(counts, ["decade"], [F.col("film_count").desc(), F.col("genre_name").asc()], "genre_rank")
    return ranked.select("decade", "genre_name", F.col("film_count").cast("bigint"),
                         F.col("genre_rank").cast("int")).orderBy("decade", "genre_rank")


def top_genre_by_decade(ranked: DataFrame) -> DataFrame:
    """The rank-1 genre of each decade (one row per decade even on a tie)."""
    return ranked.where(F.col("genre_rank") == 1).orderBy("decade")


def top_popular_films(films: DataFrame) -> DataFrame:
    """The ten most popular films of the 20th century and of 2000-2025.

    Ordered by popularity (NULL last), ties by id; repeated rows take separate ranks.
    """
    dated = (dated_films(films).where(F.year("release_date").between(CENTURIES[0][1], CENTURIES[-1][2]))
             .withColumn("century", label_ranges(F.year("release_date"), CENTURIES)))
    order = [F.col("popularity").desc_nulls_last(), F.col("id").asc(), F.col("title").asc_nulls_last(),
             F.col("overview").asc_nulls_last()]
    best = top_n_per_group(dated, ["century"], order, 10, "film_rank")
    return (best.select("title", "overview", "century", F.col("film_rank").cast("int"))
            .orderBy("century", "film_rank"))


def language_counts(films: DataFrame, languages: DataFrame) -> DataFrame:
    """Distinct film ids per language name; codes sharing a name pool their films."""
    langs = bounded_broadcast(languages.select("alpha2", "english"))
    matched = films.select("id", "original_language").join(langs, F.col("original_language") == F.col("alpha2"))
    counts = count_distinct_by(matched, ["english"], "id", "film_count")
    return (counts.select(F.col("english").alias("language"), F.col("film_count").cast("bigint"))
            .orderBy(F.col("film_count").desc(), F.col("language").asc()))


def release_trends(films: DataFrame) -> DataFrame:
    """Dated film rows per year, decade and calendar month as ``(period, count, type)``."""
    counts = period_counts(dated_films(films), "release_date")
    type_order = F.when(F.col("type") == "year", 0).when(F.col("type") == "decade", 1).otherwise(2)
    return counts.orderBy(type_order, "period")


def sample_films_per_decade(films: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable uniform sample of at most 100 dated films with an overview per decade."""
    from cairn.operators.ranking import sample_per_group

    eligible = dated_films(films.where(F.col("overview").isNotNull())).withColumn("decade", decade("release_date"))
    sampled = sample_per_group(eligible, ["decade"], SAMPLE_SIZE, seed, films.columns)
    return sampled.select("decade", "id", "title")


def themes_by_decade(films: DataFrame, seed: int = DEFAULT_SEED, model: Model | None = None) -> DataFrame:
    """Per decade: sample at most 100 dated films with an overview, summarize each overview,
    join the summaries by ``'; '`` in title (then id) order, cut to 9,000 characters and
    summarize again. Gives ``(decade, decade_themes_summary, num_films)``."""
    eligible = dated_films(films.where(F.col("overview").isNotNull())).withColumn("decade", decade("release_date"))
    return summarize_groups(eligible, ["decade"], "overview", ["title", "id"], "decade_themes_summary",
                                 "num_films", n=SAMPLE_SIZE, max_chars=SUMMARY_CHARS, seed=seed, sep="; ",
                                 summarize_each=True, model=model, sample_cols=films.columns,
                                 prompt=DECADE_PROMPT, row_prompt=OVERVIEW_PROMPT)


def theme_evolution(themes: DataFrame, model: Model | None = None) -> DataFrame:
    """One summary of the decade summaries joined by a space in decade order."""
    return summarize_all(themes, "decade_themes_summary", ["decade"], "overall_theme_evolution_summary",
                         sep=" ", model=model, prompt=EVOLUTION_PROMPT)


def mapped_passthrough(mapped: DataFrame, path: str) -> DataFrame:
    """Stores the mapped films and reads them back; list columns keep NULLs, order and emptiness."""
    return materialize(mapped, path)


# --- report figures ---------------------------------------------------------------------------

def genre_share_by_decade(ranked: DataFrame) -> DataFrame:
    """Each genre's percentage of its decade's genre counts, one decimal."""
    total = F.sum("film_count").over(Window.partitionBy("decade"))
    return ranked.select("decade", "genre_name", "film_count", share_pct(F.col("film_count"), total).alias("share_pct"))


def films_by_era(films: DataFrame) -> DataFrame:
    """Distinct dated film ids per named era, all eras present."""
    dated = dated_films(films).withColumn("year", F.year("release_date"))
    return count_by_range(dated, "year", ERAS, "era", distinct_col="id", count_col="films")


def busiest_periods(trends: DataFrame) -> DataFrame:
    """Busiest and quietest year, decade and month; ties to the smaller period."""
    return peak_periods(trends, "type", "period", "count")


def decade_growth(trends: DataFrame) -> DataFrame:
    """Each decade's dated film count against the decade ten years before."""
    decades = trends.where(F.col("type") == "decade").select(F.col("period").alias("decade"),
                                                             F.col("count").alias("films"))
    return period_growth(decades, [], "decade", "films", 10, "previous_films").select(
        "decade", "films", "previous_films", "growth").orderBy("decade")


def genre_decade_growth(ranked: DataFrame) -> DataFrame:
    """Each genre's decade count against its count one decade earlier."""
    grown = period_growth(ranked.select("genre_name", "decade", "film_count"), ["genre_name"], "decade",
                          "film_count", 10, "previous_count")
    return grown.select("genre_name", "decade", "film_count", "previous_count", "growth")


def top_genre_decade_matrix(ranked: DataFrame, k: int = 5) -> DataFrame:
    """Decade-by-genre series of the k genres with the largest all-time totals (0 when absent)."""
    return top_category_series(ranked, "genre_name", "decade", "film_count", k).orderBy("decade", "genre_name")


def top_genres_all_time(ranked: DataFrame, k: int = 5) -> DataFrame:
    """The k genres with the most distinct titles summed over decades."""
    best = top_categories(ranked, "genre_name", "film_count", k, "total_films", "genre_rank")
    return best.select(F.col("genre_rank").cast("int"), "genre_name", "total_films").orderBy("genre_rank")


def top_languages(counts: DataFrame, k: int = 12) -> DataFrame:
    """The k languages with the most films, ties by name."""
    best = top_k(counts, [F.col("film_count").desc(), F.col("language").asc()], k, "language_rank")
    return best.select(F.col("language_rank").cast("int"), "language", "film_count").orderBy("language_rank")


def language_share(counts: DataFrame, k: int = 12) -> DataFrame:
    """Each language's share of all matched films and of the k largest languages.

    ``counts`` has one row per language, so the global windows here see a few
    hundred rows at most.
    """
    everything = Window.partitionBy()
    ranked = counts.withColumn("_rank", F.row_number().over(
        Window.orderBy(F.col("film_count").desc(), F.col("language").asc())))
    top_sum = F.sum(F.when(F.col("_rank") <= k, F.col("film_count"))).over(everything)
    return ranked.select(
        "language", "film_count",
        share_pct(F.col("film_count"), F.sum("film_count").over(everything)).alias("share_all"),
        F.when(F.col("_rank") <= k, share_pct(F.col("film_count"), top_sum)).alias("share_top12"))


def distinct_language_total(films: DataFrame, languages: DataFrame) -> DataFrame:
    """Number of distinct language names with at least one film."""
    codes = films.select(F.col("original_language").alias("alpha2")).distinct()
    langs = bounded_broadcast(languages.select("alpha2", "english"))
    return distinct_total(codes.join(langs, "alpha2"), "english", "languages")


def report_headline_figures(films: DataFrame, genres: DataFrame, languages: DataFrame) -> DataFrame:
    """The report's headline numbers as ``(figure, value)`` rows.

    The year and decade figures come from one grouping-sets aggregate of the
    films, ranked per type with a window over its few hundred rows.
    """
    trends = period_counts(dated_films(films), "release_date").where(F.col("type").isin("year", "decade"))
    per_type = Window.partitionBy("type")
    ranked = (trends.withColumn("_r", F.row_number().over(per_type.orderBy(F.col("count").desc(), "period")))
              .withColumn("_total", F.sum("count").over(per_type)).where(F.col("_r") == 1))

    def figure(name, value):
        return F.struct(name.alias("figure"), value.cast("bigint").alias("value"))

    label = F.concat(F.lit("largest_"), F.col("type"))
    peaks = ranked.select(F.inline(F.filter(F.array(
        figure(label, F.col("period")),
        figure(F.concat(label, F.lit("_films")), F.col("count")),
        F.when(F.col("type") == "year", figure(F.lit("dated_films"), F.col("_total")))),
        lambda x: x.isNotNull())))
    langs = distinct_language_total(films, languages).select(F.lit("languages").alias("figure"),
                                                             F.col("languages").alias("value"))
    ranked_genres = genres_by_decade(map_genres(films, genres))
    top = top_categories(ranked_genres, "genre_name", "film_count", 1, "total", "_r").select(
        F.lit("top_genre_all_time_films").alias("figure"), F.col("total").cast("bigint").alias("value"))
    return peaks.unionByName(langs).unionByName(top)


# --- checks -------------------------------------------------------------------------------------

# The checks of each stored table of the film transform flow.
CHECKS = {
    "map_genres": [Q.not_null("overview"), Q.not_null("release_date"), Q.not_empty("original_title"),
                   Q.count_greater_than(0)],
    "genres_by_decade": [Q.not_null("decade"), Q.not_null("genre_name"), Q.count_greater_than(0)],
    "top_genre_by_decade": [Q.not_null("decade"), Q.not_null("genre_rank"), Q.less_than_or_equal("genre_rank", 1),
                            Q.count_greater_than(0)],
    "top_popular_films": [Q.not_null("title"), Q.less_than_or_equal("film_rank", 10), Q.count_greater_than(0)],
    "release_trends": [Q.count_greater_than(0)],
    "themes_by_decade": [Q.not_null("decade"), Q.not_null("decade_themes_summary")],
    "theme_evolution": [Q.not_null("overall_theme_evolution_summary")],
}


def film_transform_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The 18 checks of the film transform flow over its stored tables."""
    return Q.union_checks([Q.run_checks(tables[name], checks, name) for name, checks in CHECKS.items()])


def film_transform(films: DataFrame, genres: DataFrame, languages: DataFrame, store_dir: str,
                   seed: int = DEFAULT_SEED, model: Model | None = None) -> DataFrame:
    """The film transform flow: builds and stores its nine tables, then reports every check.

    Each table is written once under ``store_dir`` and later steps read the
    stored copy, so no table is computed twice. Tables that need only the raw
    tables, or only the same earlier table, are written as concurrent jobs.
    """
    def store(**tables: DataFrame) -> dict[str, DataFrame]:
        return materialize_many({name: (df, f"{store_dir}/{name}") for name, df in tables.items()})

    first = store(map_genres=map_genres(films, genres), themes_by_decade=themes_by_decade(films, seed, model),
                  top_popular_films=top_popular_films(films), language_counts=language_counts(films, languages),
                  release_trends=release_trends(films))
    mapped, themes = first["map_genres"], first["themes_by_decade"]
    second = store(genres_by_decade=genres_by_decade(mapped), theme_evolution=theme_evolution(themes, model),
                   mapped_passthrough=mapped)
    third = store(top_genre_by_decade=top_genre_by_decade(second["genres_by_decade"]))
    stored = {**first, **second, **third}
    tables = {name: stored[name] for name in CHECKS}
    return film_transform_checks(tables)


# --- jobs over a folder of raw tables -------------------------------------------------------------

def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_films(spark, tables_dir), read_genres(spark, tables_dir), read_languages(spark, tables_dir)


def _ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    films, genres, _ = _raw(spark, tables_dir)
    return genres_by_decade(map_genres(films, genres))


def map_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the mapped films and checks overview and date present, title not empty, rows present."""
    from cairn.session import fresh_dir

    films, genres, _ = _raw(spark, tables_dir)
    return Q.store_checked(map_genres(films, genres), fresh_dir(spark, "map_genres"), CHECKS["map_genres"],
                           "map_genres")


def genres_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cairn.session import fresh_dir

    return Q.store_checked(_ranked(spark, tables_dir), fresh_dir(spark, "genres_by_decade"),
                           CHECKS["genres_by_decade"], "genres_by_decade", ["decade", "genre_rank"])


def top_genre_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cairn.session import fresh_dir

    return Q.store_checked(top_genre_by_decade(_ranked(spark, tables_dir)), fresh_dir(spark, "top_genre_by_decade"),
                           CHECKS["top_genre_by_decade"], "top_genre_by_decade", ["decade"])


def top_popular_films_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cairn.session import fresh_dir

    return Q.store_checked(top_popular_films(read_films(spark, tables_dir)), fresh_dir(spark, "top_popular_films"),
                           CHECKS["top_popular_films"], "top_popular_films", ["century", "film_rank"])


def language_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    films, _, languages = _raw(spark, tables_dir)
    return language_counts(films, languages)


def release_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cairn.session import fresh_dir

    trends = release_trends(read_films(spark, tables_dir))
    type_order = F.when(F.col("type") == "year", 0).when(F.col("type") == "decade", 1).otherwise(2)
    return Q.store_checked(trends, fresh_dir(spark, "release_trends"), CHECKS["release_trends"],
                           "release_trends", [type_order, "period"])


def sample_films_per_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_films_per_decade(read_films(spark, tables_dir))


def themes_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cairn.session import fresh_dir

    return Q.store_checked(themes_by_decade(read_films(spark, tables_dir)), fresh_dir(spark, "themes_by_decade"),
                           CHECKS["themes_by_decade"], "themes_by_decade", ["decade"])


def theme_evolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cairn.session import fresh_dir

    store = fresh_dir(spark, "theme_evolution")
    themes = Q.store_checked(themes_by_decade(read_films(spark, tables_dir)), f"{store}/themes_by_decade",
                             CHECKS["themes_by_decade"], "themes_by_decade")
    return Q.store_checked(theme_evolution(themes), f"{store}/theme_evolution", CHECKS["theme_evolution"],
                           "theme_evolution")


def summarize_film_themes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short theme summary for each dated film with an overview (extractive by default)."""
    from cairn.operators.summarize import summarize_rows

    usable = dated_films(read_films(spark, tables_dir).where(F.col("overview").isNotNull()))
    return summarize_rows(usable, "overview", "theme_summary").select("id", "title", "release_date", "theme_summary")


def extractive_overview_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two most representative sentences of every film overview (NULL stays NULL)."""
    from cairn.functions.text import extractive_summary

    films = read_films(spark, tables_dir)
    return films.select("id", extractive_summary("overview").alias("overview_summary"))


def mapped_passthrough_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cairn.session import fresh_dir

    films, genres, _ = _raw(spark, tables_dir)
    return mapped_passthrough(map_genres(films, genres), fresh_dir(spark, "mapped_passthrough"))


def preview_films_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five films by id, popularity (descending), title, overview and release text."""
    from cairn.operators.ranking import preview

    order = [F.col("id").asc(), F.col("popularity").desc_nulls_last(), F.col("title").asc_nulls_last(),
             F.col("overview").asc_nulls_last(), F.col("release_date").asc_nulls_last()]
    return preview(read_films(spark, tables_dir), 5, order)


def genre_share_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_share_by_decade(_ranked(spark, tables_dir))


def films_by_era_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_by_era(read_films(spark, tables_dir))


def busiest_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_periods(release_trends(read_films(spark, tables_dir)))


def decade_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decade_growth(release_trends(read_films(spark, tables_dir)))


def genre_decade_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_decade_growth(_ranked(spark, tables_dir))


def top_genre_decade_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_genre_decade_matrix(_ranked(spark, tables_dir))


def top_genres_all_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_genres_all_time(_ranked(spark, tables_dir))


def top_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_languages(language_counts_job(spark, tables_dir))


def language_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_share(language_counts_job(spark, tables_dir))


def distinct_language_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    films, _, languages = _raw(spark, tables_dir)
    return distinct_language_total(films, languages)


def report_headline_figures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_headline_figures(*_raw(spark, tables_dir))


def theme_words_by_decade(films: DataFrame, words: int = 20) -> DataFrame:
    """The ``words`` that set each decade's film overviews apart from those of all other decades.

    A film counts once for each word of four or more letters in its overviews. A word's lead
    is the share of the decade's films that have it, minus its share of all other films.
    Leads are compared as whole numbers, so equal ones are ordered by word.
    """
    told = dated_films(films).where(F.col("overview").rlike(r"\S")).select("id", decade("release_date").alias("decade"), "overview")
    totals = told.groupBy("decade").agg(F.count_distinct("id").alias("total")).withColumn(
        "others", F.sum("total").over(Window.partitionBy()) - F.col("total"))
    found = F.array_distinct(F.transform(F.regexp_extract_all("overview", F.lit(r"(\p{L}{4,})")), F.lower))
    counts = told.select("id", "decade", F.explode(found).alias("word")).distinct().groupBy("decade", "word").agg(
        F.count("*").alias("films"))
    elsewhere = F.sum("films").over(Window.partitionBy("word")) - F.col("films")
    rows = counts.withColumn("elsewhere", elsewhere).join(bounded_broadcast(totals), "decade")
    lead = F.col("films") * F.greatest("others", F.lit(1)) - F.col("elsewhere") * F.col("total")
    rank = F.row_number().over(Window.partitionBy("decade").orderBy(F.desc("lead"), "word"))
    return rows.withColumn("lead", lead).where("lead > 0").withColumn("word_rank", rank).where(F.col("word_rank") <= words).select(
        "decade", "word_rank", "word", "films", (F.col("films") / F.col("total")).alias("share"),
        F.when(F.col("others") > 0, F.col("elsewhere") / F.col("others")).otherwise(0.0).alias("other_share"))


def theme_words_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return theme_words_by_decade(read_films(spark, tables_dir))

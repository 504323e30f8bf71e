"""Load flows: the film catalogue files and the retailer's lake.

The lake keeps each source under its own folder, partitioned by the UTC date
of the row (``year=/month=/day=``; store feedback adds a leading
``store_id=`` level and is kept as CSV). Sources are addressed by a prefix
ending in the first partition folder name plus an include glob, and are read
with their declared schemas, never inferred. Every load stores its rows
unchanged (repeats kept) and reports its checks without removing rows.

A load records how it ended (``FlowRunSuccess`` or ``FlowRunError``) in a
run-event table; the transform flows start only if its latest run succeeded.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import parse_ymd_date
from cairn.operators import quality as Q
from cairn.operators.events import with_flow
from cairn.operators.tables import normalize_names, union_all
from cairn.session import fresh_dir, table_path
from cairn.sources.files import read_auto, read_csv, read_partitioned, with_lineage
from cairn.sources.tables import materialize, materialize_many

FILMS_SCHEMA = ("id bigint, title string, original_title string, original_language string, overview string, "
                "release_date string, popularity double, genre_ids string")
GENRES_SCHEMA = "id bigint, name string"
LANGUAGES_SCHEMA = "alpha2 string, english string"
PURCHASE_SCHEMAS = {
    "store": "Id string, Timestamp timestamp, StoreId string, ClimberId string, ProductCode string, "
             "Quantity bigint, UnitPrice double",
    "web": "Id string, Timestamp timestamp, ClimberId string, ProductCode string, Quantity bigint, UnitPrice double",
    "vendor": "Id string, Timestamp timestamp, VendorId string, ProductCode string, Quantity bigint, UnitPrice double",
}
SOCIAL_SCHEMA = ("platform string, id string, timestamp timestamp, author string, climber_id string, text string, "
                 "likes bigint")
FEEDBACK_SCHEMA = ("feedback_id string, source string, timestamp timestamp, climber_id string, store_id string, "
                   "rating int, comment string")
# Store feedback files: the store comes from the folder, so the file columns omit it.
STORE_FEEDBACK_SCHEMA = ("feedback_id string, source string, timestamp timestamp, climber_id string, rating int, "
                         "comment string, store_id string, year int, month int, day int")
ROUTE_CLOSURES_SCHEMA = "RouteId string, StartDate string, EndDate string, Reason string"
# Text layout of timestamps in CSV files, to the microsecond.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

FEEDS = ["quill", "beacon", "murmur", "lattice"]
CHECKED_FEEDS = ["quill", "beacon", "murmur"]
CHANNEL_TABLES = {"store": "sales_stores", "web": "sales_website", "vendor": "sales_vendors"}


def _columns(schema: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in schema.split(",")]


@dataclass(frozen=True)
class Source:
    """One lake source: where its files are and how to read them."""

    name: str
    prefix: str
    include: str
    fmt: str
    schema: str
    options: tuple = ()

    def read(self, spark: SparkSession, lake_root: str) -> DataFrame:
        return read_partitioned(spark, f"{lake_root.rstrip('/')}/{self.prefix}", self.include, self.fmt,
                                self.schema, **dict(self.options))


DAY_FOLDERS = "*/month=*/day=*/*.parquet"

SOURCES = {
    "sales_stores": Source("sales_stores", "sales/stores/year=", DAY_FOLDERS, "parquet", PURCHASE_SCHEMAS["store"]),
    "sales_website": Source("sales_website", "sales/website/year=", DAY_FOLDERS, "parquet", PURCHASE_SCHEMAS["web"]),
    "sales_vendors": Source("sales_vendors", "sales/vendors/year=", DAY_FOLDERS, "parquet", PURCHASE_SCHEMAS["vendor"]),
    **{feed: Source(feed, f"social/{feed}/year=", DAY_FOLDERS, "parquet", SOCIAL_SCHEMA) for feed in FEEDS},
    "feedback_climbers": Source("feedback_climbers", "feedback/climbers/year=", DAY_FOLDERS, "parquet",
                                FEEDBACK_SCHEMA),
    "feedback_website": Source("feedback_website", "feedback/website/year=", DAY_FOLDERS, "parquet", FEEDBACK_SCHEMA),
    "feedback_stores": Source("feedback_stores", "feedback/stores/store_id=", "*/year=*/month=*/day=*/*.csv", "csv",
                              STORE_FEEDBACK_SCHEMA, (("timestampFormat", CSV_TIMESTAMP_FORMAT),)),
}


LAKE_TABLES = [*SOURCES, "route_closures"]

TELEMETRY_SCHEMA = "reading_id bigint, timestamp timestamp, {} string, route_id string, altitude_m double"
SENSOR_SOURCES = {
    "telemetry_climbers": Source("telemetry_climbers", "telemetry/climbers/year=", DAY_FOLDERS, "parquet",
                                 TELEMETRY_SCHEMA.format("climber_id") + ", heart_rate int"),
    "telemetry_guides": Source("telemetry_guides", "telemetry/guides/year=", DAY_FOLDERS, "parquet", TELEMETRY_SCHEMA.format("guide_id")),
    "weather_routes": Source("weather_routes", "weather/routes/year=", DAY_FOLDERS, "parquet",
                             "reading_id bigint, timestamp timestamp, route_id string, condition string, temperature_c double, wind_kmh double"),
    "weather_sensors": Source("weather_sensors", "weather/sensors/year=", DAY_FOLDERS, "parquet",
                              "reading_id bigint, timestamp timestamp, sensor_id string, temperature_c double, precipitation_mm double"),
}
STORES_SCHEMA = "store_id string, name string, warehouse_id string"
SEEDS_SCHEMA = "id string, sheet string, name string, length_km double, top_m double, home_route_id string, capacity bigint"
# The tables that the seed sheets become, each with its own columns.
SEED_TABLES = {"routes": ["id", "name", "length_km", "top_m"], "guides": ["id", "name", "home_route_id"],
               "warehouses": ["id", "name", "capacity"]}


# --- run events -------------------------------------------------------------------------------

def record_run(spark: SparkSession, events_path: str, flow: str, succeeded: bool = True) -> None:
    """Appends one run event for ``flow`` to the run-event table."""
    now = F.current_timestamp()
    body = F.to_json(F.struct(F.struct(F.lit(flow).alias("flow")).alias("data")))
    event = spark.range(1).select(F.unix_micros(now).alias("event_id"), now.alias("ts"),
                                  F.lit("FlowRunSuccess" if succeeded else "FlowRunError").alias("type"),
                                  body.alias("event"))
    event.write.mode("append").parquet(events_path)


@contextmanager
def recorded_run(spark: SparkSession, events_path: str | None, flow: str) -> Iterator[None]:
    """Records how the enclosed work of ``flow`` ends, success or failure; without a path nothing is recorded."""
    try:
        yield
    except Exception:
        if events_path:
            record_run(spark, events_path, flow, succeeded=False)
        raise
    if events_path:
        record_run(spark, events_path, flow)


def latest_run_succeeded(spark: SparkSession, events_path: str, flow: str) -> bool:
    """Whether the latest finished run of ``flow`` in the run-event table succeeded."""
    runs = with_flow(spark.read.parquet(events_path)).where(
        (F.col("flow") == flow) & F.col("type").isin("FlowRunSuccess", "FlowRunError"))
    latest = runs.agg(F.max_by("type", F.struct("ts", "event_id")).alias("t")).first()
    return latest is not None and latest.t == "FlowRunSuccess"


# --- film load flow ---------------------------------------------------------------------------

FILM_FILE_SCHEMAS = {"films": FILMS_SCHEMA, "genres": GENRES_SCHEMA, "languages": LANGUAGES_SCHEMA}
FILM_LOAD_CHECKS = {
    "films": [Q.count_greater_than(0), Q.not_null("original_title")],
    "genres": [Q.count_greater_than(0), Q.not_null("id"), Q.not_null("name")],
    "languages": [Q.count_greater_than(0), Q.not_null("english")],
}


def _load_file(spark: SparkSession, name: str, path: str, store_path: str) -> tuple[DataFrame, DataFrame]:
    stored = materialize(read_auto(spark, path, FILM_FILE_SCHEMAS[name]), store_path)
    return stored, Q.run_checks(stored, FILM_LOAD_CHECKS[name], name)


def load_films(spark: SparkSession, path: str, store_path: str) -> tuple[DataFrame, DataFrame]:
    """Reads the films catalogue with its column types and stores it unchanged; returns table and checks."""
    return _load_file(spark, "films", path, store_path)


def load_genres(spark: SparkSession, path: str, store_path: str) -> tuple[DataFrame, DataFrame]:
    return _load_file(spark, "genres", path, store_path)


def load_languages(spark: SparkSession, path: str, store_path: str) -> tuple[DataFrame, DataFrame]:
    return _load_file(spark, "languages", path, store_path)


def film_extract_load(spark: SparkSession, films_path: str, genres_path: str, languages_path: str, store_dir: str,
                      events_path: str | None = None) -> DataFrame:
    """The film load flow: stores the three files as tables and reports the seven load checks.

    The three files load as concurrent jobs. Failed checks are reported, never
    hidden; how the flow ends is recorded when ``events_path`` is given.
    """
    paths = {"films": films_path, "genres": genres_path, "languages": languages_path}
    with recorded_run(spark, events_path, "extract-load"):
        stored = materialize_many({name: (partial(read_auto, spark, path, FILM_FILE_SCHEMAS[name]),
                                          f"{store_dir}/{name}") for name, path in paths.items()})
        checks = Q.union_checks([Q.run_checks(stored[name], FILM_LOAD_CHECKS[name], name) for name in paths])
        return materialize(checks, f"{store_dir}/_checks")


def film_extract_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the ``films``, ``genres`` and ``languages`` files of a folder."""
    store = fresh_dir(spark, "film_load")
    return film_extract_load(spark, table_path(tables_dir, "films"), table_path(tables_dir, "genres"),
                             table_path(tables_dir, "languages"), store, f"{store}/run_events")


def film_transform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the film load flow, then the transform flow once the load has recorded its success.

    Returns the 18 transform checks.
    """
    from cairn.plans.films import film_transform

    store = fresh_dir(spark, "film_flows")
    events = f"{store}/run_events"
    Q.report(film_extract_load(spark, table_path(tables_dir, "films"), table_path(tables_dir, "genres"),
                               table_path(tables_dir, "languages"), f"{store}/load", events))
    if not latest_run_succeeded(spark, events, "extract-load"):
        raise RuntimeError("the film load flow has not succeeded; the transform does not start")
    read = spark.read.parquet
    return film_transform(read(f"{store}/load/films"), read(f"{store}/load/genres"), read(f"{store}/load/languages"),
                          f"{store}/transform")


def load_films_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    films, checks = load_films(spark, table_path(tables_dir, "films"), fresh_dir(spark, "films"))
    Q.report(checks)
    return films


# --- lake load flow ---------------------------------------------------------------------------

def purchase_channel_rows(spark: SparkSession, lake_root: str, channel: str) -> DataFrame:
    """The raw rows of one purchase channel, in its declared columns."""
    return SOURCES[CHANNEL_TABLES[channel]].read(spark, lake_root).select(*_columns(PURCHASE_SCHEMAS[channel]))


def channel_counts(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per channel with its row and NULL-time counts."""
    return union_all([df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                             F.count_if(F.col("Timestamp").isNull()).cast("bigint").alias("null_timestamps"))
                      .select(F.lit(channel).alias("channel"), "row_count", "null_timestamps")
                      for channel, df in stored.items()])


def load_purchase_channels(spark: SparkSession, lake_root: str, store_dir: str) -> DataFrame:
    """Stores each purchase channel unchanged; one row per channel with its row and NULL-time counts."""
    stored = materialize_many({channel: (partial(purchase_channel_rows, spark, lake_root, channel),
                                         f"{store_dir}/{name}") for channel, name in CHANNEL_TABLES.items()})
    return channel_counts(stored)


def feed_rows(spark: SparkSession, lake_root: str, feed: str) -> DataFrame:
    return SOURCES[feed].read(spark, lake_root).select(*_columns(SOCIAL_SCHEMA))


def feed_checks(stored: dict[str, DataFrame]) -> DataFrame:
    """The id and time checks of the checked feeds."""
    return Q.union_checks([Q.run_checks(stored[feed], [Q.not_null("id"), Q.not_null("timestamp")], feed)
                           for feed in CHECKED_FEEDS])


def load_social_feeds(spark: SparkSession, lake_root: str, store_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stores one table per feed; returns all stored rows and the id and time checks of three feeds."""
    stored = materialize_many({feed: (partial(feed_rows, spark, lake_root, feed), f"{store_dir}/{feed}")
                               for feed in FEEDS})
    return union_all([stored[feed] for feed in FEEDS]), feed_checks(stored)


def climber_feedback_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """Climber feedback with the source file of each row and the time of the load."""
    scan = SOURCES["feedback_climbers"].read(spark, lake_root)
    return with_lineage(scan).select(*_columns(FEEDBACK_SCHEMA), "raw_uri", "ingested_at")


def load_climber_feedback(spark: SparkSession, lake_root: str, store_path: str) -> DataFrame:
    """Stores climber feedback with the source file of each row and the time of the load."""
    return materialize(climber_feedback_rows(spark, lake_root), store_path)


def website_feedback_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    return SOURCES["feedback_website"].read(spark, lake_root).select(*_columns(FEEDBACK_SCHEMA))


def load_website_feedback(spark: SparkSession, lake_root: str, store_path: str) -> DataFrame:
    return materialize(website_feedback_rows(spark, lake_root), store_path)


def store_feedback_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """The CSV store feedback with the store and date taken from its folders."""
    return SOURCES["feedback_stores"].read(spark, lake_root).select(*_columns(FEEDBACK_SCHEMA), "year", "month", "day")


def load_store_feedback(spark: SparkSession, lake_root: str, store_path: str) -> DataFrame:
    """Stores the CSV store feedback with the store and date taken from its folders."""
    return materialize(store_feedback_rows(spark, lake_root), store_path)


def route_closure_rows(spark: SparkSession, path: str) -> DataFrame:
    """The closure sheet with snake_case column names and its dates read."""
    sheet = normalize_names(read_csv(spark, path, ROUTE_CLOSURES_SCHEMA))
    dated = sheet.withColumns({"start_date": parse_ymd_date("start_date"), "end_date": parse_ymd_date("end_date")})
    return dated.select("route_id", "start_date", "end_date", "reason")


def load_route_closures(spark: SparkSession, path: str, store_path: str) -> DataFrame:
    """Reads the closure sheet, gives its columns snake_case names and reads its dates."""
    return materialize(route_closure_rows(spark, path), store_path)


def lake_extract_load(spark: SparkSession, lake_root: str, closures_path: str, store_dir: str,
                      events_path: str | None = None, feedback_root: str | None = None) -> DataFrame:
    """The hourly lake load flow: stores every source and reports the six social feed checks.

    The eleven sources are independent, so their writes run as concurrent
    jobs. ``feedback_root`` names the lake that holds the feedback, if it is another one. Records in the run-event table whether the flow succeeded, which decides
    whether the transform flows start.
    """
    tables = {name: (partial(purchase_channel_rows, spark, lake_root, channel), f"{store_dir}/{name}")
              for channel, name in CHANNEL_TABLES.items()}
    tables.update({feed: (partial(feed_rows, spark, lake_root, feed), f"{store_dir}/{feed}") for feed in FEEDS})
    feedback = feedback_root or lake_root
    tables["feedback_climbers"] = (partial(climber_feedback_rows, spark, feedback), f"{store_dir}/feedback_climbers")
    tables["feedback_website"] = (partial(website_feedback_rows, spark, feedback), f"{store_dir}/feedback_website")
    tables["feedback_stores"] = (partial(store_feedback_rows, spark, feedback), f"{store_dir}/feedback_stores")
    tables["route_closures"] = (partial(route_closure_rows, spark, closures_path), f"{store_dir}/route_closures")
    with recorded_run(spark, events_path, "extract-load"):
        return materialize(feed_checks(materialize_many(tables)), f"{store_dir}/_checks")


def purchases_transform_after_load(spark: SparkSession, lake_root: str, closures_path: str, store_dir: str,
                                   expected_rows: int) -> DataFrame:
    """Runs the lake load flow, then the purchase transform once the load recorded its success."""
    from cairn.plans.purchases import purchases_transform

    events = f"{store_dir}/run_events"
    lake_extract_load(spark, lake_root, closures_path, f"{store_dir}/lake", events)
    if not latest_run_succeeded(spark, events, "extract-load"):
        raise RuntimeError("the lake load flow has not succeeded; the transform does not start")
    read = spark.read.parquet
    return purchases_transform(read(f"{store_dir}/lake/sales_stores"), read(f"{store_dir}/lake/sales_website"),
                               read(f"{store_dir}/lake/sales_vendors"), f"{store_dir}/transform", expected_rows)


# --- telemetry, weather and seeds ---------------------------------------------------------------

def split_sheets(rows: DataFrame, store_dir: str, tables: dict[str, list[str]] = SEED_TABLES, by: str = "sheet") -> dict[str, DataFrame]:
    """Stores one sheet as several tables, each with its own columns, in a single pass over the rows.

    ``tables`` names the columns of each value of ``by``; rows with another value are stored as well,
    but belong to no table.
    """
    rows.write.mode("overwrite").partitionBy(by).parquet(store_dir)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(store_dir)
    return {name: stored.where(F.col(by) == name).select(columns) for name, columns in tables.items()}


def load_sensors_and_seeds(spark: SparkSession, lake_root: str, seeds_path: str, stores_path: str, store_dir: str) -> dict[str, DataFrame]:
    """Stores the telemetry, weather and seed sources unchanged as eight tables, repeats included.

    The route, guide and warehouse sheets come as one file and are split while they are written.
    """
    plain = {name: (partial(_source_rows, spark, lake_root, source), f"{store_dir}/{name}") for name, source in SENSOR_SOURCES.items()}
    plain["stores"] = (partial(read_auto, spark, stores_path, STORES_SCHEMA), f"{store_dir}/stores")
    return {**materialize_many(plain), **split_sheets(read_auto(spark, seeds_path, SEEDS_SCHEMA), f"{store_dir}/seeds")}


def _source_rows(spark: SparkSession, lake_root: str, source: Source) -> DataFrame:
    return source.read(spark, lake_root).select(*_columns(source.schema))


# --- profiles -----------------------------------------------------------------------------------

RAW_TABLES = ["films", "genres", "languages", "web_purchases", "store_purchases", "vendor_purchases", "social_posts",
              "feedback", "flow_runs", "route_closures"]


def profile_tables(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Columns, types, order and row counts of each raw table, with empty and name-clash flags."""
    return union_all([Q.profile_table(spark.read.parquet(table_path(tables_dir, n)), n)
                           for n in (names or RAW_TABLES)])


def profile_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_tables(spark, tables_dir)

"""Ingestion of landed payloads into the stored tables, with quarantine.

Grid publication payloads become gas_readings rows and archive weather payloads
become daily station rows; both are merged into their store by key (latest load
wins).  Outage notices and model versions are reduced the same way.  Backfills
run month chunk by month chunk and note the payloads they took in, so a stopped run
goes on with those that are missing.  Stores are partitioned by month, and only months
with new rows are rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.functions.calendar import run_day, yyyymmdd
from zonecast.operators.latest import latest_per_key
from zonecast.operators.partitioned import KeyedTable, merge_latest, start_table, stored_rows, upsert
from zonecast.operators.versioned import committed_versions, write_version
from zonecast.plans.accuracy import dedupe_weather
from zonecast.plans.features import DEFAULT_AS_OF, _as_date
from zonecast.sources.payloads import (
    WEATHER_CHECKS_CTE as _WEATHER_CHECKS_CTE, WEATHER_HOURS_CTE as _WEATHER_HOURS_CTE,
    grid_observations, grid_payload_usable, grid_rejects, payload_daily_rows, weather_hours, weather_rejects,
)
from zonecast.session import job_folder, materialize
from zonecast.sources.tables import SCHEMAS, read_table

GRID_KEY = ["zone", "applicable_at", "data_item"]
GRID_ORDER = ["created_at", "value", "unit"]
WEATHER_KEY = ["run_date", "location", "step_hours"]
READINGS = KeyedTable(SCHEMAS["gas_readings"], GRID_KEY, GRID_ORDER, "date_format(applicable_at, 'yyyy-MM')")
WEATHER_COLUMNS = SCHEMAS["weather"].fieldNames()
OUTAGE_ORDER = ["published_at", "unavailableCapacity", "eventStart"]


# ------------------------------------------------------------------ quarantine

def quarantine_grid_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Rejected grid payloads and dropped publication records, with the reason."""
    return grid_rejects(read_table(spark, root, "grid_payloads"))


def quarantine_weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Rejected weather payloads, with the reason."""
    return weather_rejects(read_table(spark, root, "weather_payloads"))


def weather_hourly_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted weather payload flattened to one row per station hour."""
    return weather_hours(read_table(spark, root, "weather_payloads")).drop("requested_at")


# ------------------------------------------------------------- grid ingestion

def apply_new_payloads(spark: SparkSession, payloads: DataFrame, store_dir: str,
                       write: Callable[[DataFrame, int], None]) -> bool:
    """Call ``write(payloads, version)`` for the payloads that the store has not taken in yet, if there are any.

    Their ids are recorded last, beside the store, so a run that died before repeats its
    version.  Payloads that land while it runs wait for the next call.
    """
    done = committed_versions(spark, f"{store_dir}/applied")
    ids = payloads.select("payload_id").distinct()
    if done:
        ids = ids.join(spark.read.parquet(f"{store_dir}/applied").select("payload_id"), "payload_id", "left_anti")
    ids = materialize(ids)
    if ids.isEmpty():
        return False
    version = max(done, default=0) + 1
    write(payloads.join(ids, "payload_id", "left_semi"), version)
    write_version(ids, f"{store_dir}/applied", version)
    return True


def merge_grid_readings(stored: DataFrame, payloads: DataFrame) -> DataFrame:
    """Stored readings merged with accepted payload records: latest load per key, then larger value."""
    return merge_latest(stored.select(*SCHEMAS["gas_readings"].fieldNames()), grid_observations(payloads),
                        GRID_KEY, GRID_ORDER)


def backfill_grid_observations(spark: SparkSession, root: str) -> DataFrame:
    """The gas_readings store after upserting every landed grid payload."""
    return merge_grid_readings(read_table(spark, root, "gas_readings"), read_table(spark, root, "grid_payloads"))


def take_in_grid_payloads(spark: SparkSession, payloads: DataFrame, seed: DataFrame, store_dir: str,
                          rejects_dir: str) -> bool:
    """Merge the payloads that a readings store lacks; ``seed`` starts a new store.

    Returns whether there were any.  Read the store with :func:`stored_readings`.
    """
    start_table(spark, store_dir, READINGS, seed)

    def write(part: DataFrame, version: int) -> None:
        write_version(grid_rejects(part), rejects_dir, version)
        upsert(spark, store_dir, READINGS, grid_observations(part))

    return apply_new_payloads(spark, payloads, store_dir, write)


def stored_readings(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current rows of a readings store."""
    return stored_rows(spark, store_dir, READINGS)


def month_chunks(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Calendar-month chunks from the 1st of start's month; the last ends on end."""
    out, m = [], dt.date(start.year, start.month, 1)
    while m <= end:
        nxt = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
        out.append((m, min(nxt - dt.timedelta(days=1), end)))
        m = nxt
    return out if start <= end else []


def run_grid_backfill(spark: SparkSession, root: str, store_dir: str, rejects_dir: str,
                      start: dt.date | str, end: dt.date | str, months_per_step: int = 12,
                      max_steps: int | None = None) -> DataFrame:
    """Upsert grid payloads into a keyed readings store, a group of month chunks per step.

    The store starts from gas_readings; a step merges the accepted records of the
    payloads whose range_start falls in its months and that no earlier run took in, and
    rewrites just the months of these records.  A restart, a longer range or payloads that land
    later add just what is missing.  Rejects of each step are written beside it.  ``max_steps`` bounds the new steps of one call.
    Returns the current store.
    """
    start, end = _as_date(start), _as_date(end)
    payloads = read_table(spark, root, "grid_payloads")
    chunks = month_chunks(start, end)
    steps = [chunks[i:i + months_per_step] for i in range(0, len(chunks), months_per_step)]
    seed = read_table(spark, root, "gas_readings")
    start_table(spark, store_dir, READINGS, seed)
    done = 0
    for step in steps:
        if max_steps is not None and done >= max_steps:
            break
        in_months = F.col("range_start").between(F.lit(step[0][0]), F.lit(step[-1][1]))
        done += take_in_grid_payloads(spark, payloads.filter(in_months), seed, store_dir, rejects_dir)
    return stored_readings(spark, store_dir)


def grid_backfill_chunks(spark: SparkSession, root: str, start: dt.date | str | None = None,
                         end: dt.date | str | None = None, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Calendar-month chunks of [start, end] for every zone of gas_readings.

    Defaults: start = as_of - 3 years, end = as_of - 1 day.  The chunks are
    generated per zone with ``sequence``, so no zone list is gathered.
    """
    as_of = _as_date(as_of)
    first = F.lit(_as_date(start)) if start else F.add_months(F.lit(as_of), -36)   # 29 February becomes the 28th
    end = _as_date(end) if end else as_of - dt.timedelta(days=1)
    zones = read_table(spark, root, "gas_readings").select("zone").distinct()
    return zone_month_chunks(zones, first, F.lit(end))


def zone_month_chunks(zones: DataFrame, start, end) -> DataFrame:
    first = F.trunc(start, "month")
    months = F.when(first <= end, F.sequence(first, end, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array())
    return (zones.select("zone", F.explode(months).alias("chunk_start"))
            .withColumn("chunk_end", F.least(F.last_day("chunk_start"), end))
            .select("zone", "chunk_start", "chunk_end"))


def grid_refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Zone-month chunks with no usable grid payload, with attempts and the last status."""
    meta = grid_payload_usable(read_table(spark, root, "grid_payloads"))
    bounds = meta.select(F.min("range_start").alias("s"), F.max("range_end").alias("e"))
    start, end = bounds.select("s").scalar(), bounds.select("e").scalar()
    chunks = zone_month_chunks(meta.select("zone").distinct(), start, end)
    tried = (meta.groupBy("zone", F.trunc("range_start", "month").alias("chunk_start"))
             .agg(F.count(F.lit(1)).alias("attempts"), F.max(F.col("usable").cast("int")).alias("_usable"),
                  F.max_by("http_status", F.struct("received_at", "payload_id")).alias("last_status")))
    return (chunks.join(tried, ["zone", "chunk_start"], "left")
            .filter(F.coalesce(F.col("_usable"), F.lit(0)) == 0)
            .select("zone", "chunk_start", "chunk_end", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    "last_status"))


def grid_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored latest reading vs latest payload value per key, with a match status."""
    stored = latest_per_key(read_table(spark, root, "gas_readings"), GRID_KEY, GRID_ORDER)
    landed = latest_per_key(grid_observations(read_table(spark, root, "grid_payloads")), GRID_KEY, GRID_ORDER)
    s, p = F.col("stored_value"), F.col("payload_value")
    return (stored.select(*GRID_KEY, F.col("value").alias("stored_value"), F.lit(True).alias("_s"))
            .join(landed.select(*GRID_KEY, F.col("value").alias("payload_value"), F.lit(True).alias("_p")),
                  GRID_KEY, "full")
            .withColumn("status", F.when(F.col("_s").isNull(), "missing_in_store")
                        .when(F.col("_p").isNull(), "missing_in_payloads")
                        .when(s.isNull() != p.isNull(), "differs")
                        .when(F.abs(s - p) > 0.005, "differs").otherwise("match"))
            .select(*GRID_KEY, "stored_value", "payload_value", "status"))


# ---------------------------------------------------------- weather ingestion

def payload_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """One daily row per station from the latest accepted archive payload covering the day."""
    daily = payload_daily_rows(read_table(spark, root, "weather_payloads"))
    pick = latest_per_key(daily, ["location", "gas_date"], ["requested_at", "payload_id"])
    return pick.select("location", "zone", "gas_date", "hours", "t2m_c", "wind_ms", "tp_mm",
                       F.col("requested_at").alias("loaded_at"))


def new_weather_rows(payloads: DataFrame) -> DataFrame:
    """Daily archive payload rows in the stored weather layout (created_at = requested_at)."""
    return payload_daily_rows(payloads).select(
        yyyymmdd("gas_date").alias("run_date"), "location", "zone", F.lit(0).alias("step_hours"),
        "t2m_c", "wind_ms", "tp_mm", F.lit(None).cast("double").alias("msl_hpa"),
        F.col("requested_at").alias("created_at"))


def merge_weather(stored: DataFrame, payloads: DataFrame) -> DataFrame:
    """Stored weather merged with new daily rows: latest load, then new rows, then larger values."""
    old = stored.select(*WEATHER_COLUMNS).withColumn("_new", F.lit(0))
    new = new_weather_rows(payloads).withColumn("_new", F.lit(1))
    return merge_latest(old, new, WEATHER_KEY,
                        ["created_at", "_new", "t2m_c", "wind_ms", "tp_mm", "msl_hpa"]).drop("_new")


def backfill_weather_observed(spark: SparkSession, root: str) -> DataFrame:
    """The weather table after upserting daily rows of every accepted archive payload."""
    return merge_weather(read_table(spark, root, "weather"), read_table(spark, root, "weather_payloads"))


# Stored weather carries whether a row came from a payload: on equal load times a new row wins.
WEATHER_STORE_SCHEMA = T.StructType([*SCHEMAS["weather"].fields, T.StructField("_new", T.IntegerType())])
WEATHER_ORDER = ["created_at", "_new", "t2m_c", "wind_ms", "tp_mm", "msl_hpa"]
# Payloads bring observed days only, so these have partitions of their own, apart from the many forecast steps.
WEATHER = KeyedTable(WEATHER_STORE_SCHEMA, WEATHER_KEY, WEATHER_ORDER,
                     "concat(substring(run_date, 1, 6), if(step_hours = 0, '-observed', ''))")


def take_in_weather_payloads(spark: SparkSession, payloads: DataFrame, seed: DataFrame, store_dir: str,
                             rejects_dir: str) -> bool:
    """Merge the archive payloads that a weather store lacks; ``seed`` starts a new store.

    Returns whether there were any.  Read the store with :func:`stored_weather`.
    """
    start_table(spark, store_dir, WEATHER, seed.withColumn("_new", F.lit(0)))

    def write(part: DataFrame, version: int) -> None:
        write_version(weather_rejects(part), rejects_dir, version)
        upsert(spark, store_dir, WEATHER, new_weather_rows(part).withColumn("_new", F.lit(1)))

    return apply_new_payloads(spark, payloads, store_dir, write)


def stored_weather(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current rows of a weather store."""
    return stored_rows(spark, store_dir, WEATHER).drop("_new")


def run_weather_backfill(spark: SparkSession, root: str, store_dir: str, rejects_dir: str) -> DataFrame:
    """Upsert archive weather payloads into a keyed weather store.

    The store starts from the weather table; each run merges the daily rows of the accepted
    payloads that no earlier run took in.  Rejected payloads go to ``rejects_dir``; they
    never stop the other stations.  Returns the current table.
    """
    take_in_weather_payloads(spark, read_table(spark, root, "weather_payloads"), read_table(spark, root, "weather"),
                             store_dir, rejects_dir)
    return stored_weather(spark, store_dir)


def weather_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored observed weather vs daily values rolled up from archive payloads, per station-day."""
    cur = dedupe_weather(read_table(spark, root, "weather").filter(F.col("step_hours") == 0))
    stored = cur.select("location", run_day("run_date").alias("gas_date"), F.col("t2m_c").alias("stored_t2m"),
                        F.col("tp_mm").alias("stored_tp"), F.lit(True).alias("_s"))
    landed = payload_daily_weather(spark, root).select(
        "location", "gas_date", F.col("t2m_c").alias("payload_t2m"), F.col("tp_mm").alias("payload_tp"),
        F.lit(True).alias("_p"))

    def differs(a: str, b: str):
        return (F.col(a).isNull() != F.col(b).isNull()) | (F.abs(F.col(a) - F.col(b)) > 0.5)

    return (stored.join(landed, ["location", "gas_date"], "full")
            .withColumn("status", F.when(F.col("_s").isNull(), "missing_in_store")
                        .when(F.col("_p").isNull(), "missing_in_payloads")
                        .when(F.coalesce(differs("stored_t2m", "payload_t2m"), F.lit(False))
                              | F.coalesce(differs("stored_tp", "payload_tp"), F.lit(False)), "differs")
                        .otherwise("match"))
            .select("location", "gas_date", "stored_t2m", "payload_t2m", "stored_tp", "payload_tp", "status"))


# ------------------------------------------------------- outages and versions

def current_notices(notices: DataFrame) -> DataFrame:
    """One row per outage id: latest published, then larger capacity (nulls last), then later start."""
    return latest_per_key(notices, ["id"], OUTAGE_ORDER)


def current_outage_notices(spark: SparkSession, root: str) -> DataFrame:
    """Each outage notice once, in its latest published version."""
    return current_notices(read_table(spark, root, "outage_notices"))


def write_current_notices(notices: DataFrame, table_dir: str, version: int) -> None:
    """Write the current-notice snapshot as a new version of the notices table."""
    write_version(current_notices(notices), table_dir, version)


def version_retention(versions: DataFrame, keep: int = 3) -> DataFrame:
    """Rank saved model versions per zone and model; keep the newest ``keep``."""
    w = Window.partitionBy("zone", "model_name").orderBy(F.desc("saved_at"), F.desc("artifact_uri"))
    ranked = versions.dropDuplicates(["artifact_uri"]).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("zone", "model_name", "saved_at", "artifact_uri", "rank",
                         F.when(F.col("rank") <= keep, "keep").otherwise("expire").alias("action"),
                         (F.col("rank") == 1).alias("is_current"))


def archive_versions(status: DataFrame, archive_dir: str) -> None:
    """Add the versions that a retention table expires to an archive, unless they are in it already.

    Other columns, the artefact itself for instance, are kept with them.
    """
    spark = status.sparkSession
    done = committed_versions(spark, archive_dir)
    expired = status.filter(F.col("action") == "expire").drop("rank", "action", "is_current")
    if done:
        expired = expired.join(spark.read.parquet(archive_dir).select("artifact_uri"), "artifact_uri", "left_anti")
    write_version(expired, archive_dir, max(done, default=0) + 1)


def listed_versions(versions: DataFrame, archive_dir: str) -> DataFrame:
    """The saved versions that are not archived."""
    spark = versions.sparkSession
    if not committed_versions(spark, archive_dir):
        return versions
    return versions.join(spark.read.parquet(archive_dir).select("artifact_uri"), "artifact_uri", "left_anti")


def model_version_retention(spark: SparkSession, root: str, keep: int = 3, archive_dir: str | None = None) -> DataFrame:
    """Every saved model version ranked per zone and model: keep the newest three, expire and archive the rest.

    The archive gets a row per expired version; by default it lies below the checkpoint folder.
    """
    status = version_retention(read_table(spark, root, "model_versions"), keep)
    archive_versions(status, archive_dir or job_folder(spark, "version_archive"))
    return status


MODEL_VERSION_RETENTION_SQL = """
WITH r AS (SELECT zone, model_name, saved_at, artifact_uri,
                  CAST(ROW_NUMBER() OVER (PARTITION BY zone, model_name ORDER BY saved_at DESC, artifact_uri DESC)
                       AS INTEGER) AS rank
           FROM (SELECT DISTINCT * FROM model_versions))
SELECT zone, model_name, saved_at, artifact_uri, rank, CASE WHEN rank <= 3 THEN 'keep' ELSE 'expire' END AS action,
       rank = 1 AS is_current FROM r
"""

CURRENT_OUTAGE_NOTICES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY published_at DESC, unavailableCapacity DESC NULLS LAST,
         eventStart DESC) AS rn FROM outage_notices) WHERE rn = 1
"""

GRID_BACKFILL_CHUNKS_SQL = """
WITH z AS (SELECT DISTINCT zone FROM gas_readings),
m AS (SELECT CAST(unnest(generate_series(DATE '2021-06-01', DATE '2024-06-29', INTERVAL 1 MONTH)) AS DATE) AS s)
SELECT zone, s AS chunk_start, LEAST(last_day(s), DATE '2024-06-29') AS chunk_end FROM z, m
"""


QUARANTINE_WEATHER_PAYLOADS_SQL = f"""
WITH {_WEATHER_CHECKS_CTE}
SELECT payload_id, location, zone, kind, reason FROM judged WHERE reason IS NOT NULL
"""

WEATHER_HOURLY_ROWS_SQL = f"""
WITH {_WEATHER_HOURS_CTE}
SELECT payload_id, position, location, zone, kind, local_time, gas_date, t2m_c, wind_kmh, precip_mm FROM hours
"""

PAYLOAD_DAILY_WEATHER_SQL = f"""
WITH {_WEATHER_HOURS_CTE},
daily AS (
  SELECT payload_id, location, zone, requested_at, gas_date, CAST(COUNT(*) AS INTEGER) AS hours, AVG(t2m_c) AS t2m_c,
         AVG(wind_kmh) AS wind_ms, COALESCE(SUM(precip_mm), 0.0) AS tp_mm
  FROM hours WHERE kind = 'archive' GROUP BY 1, 2, 3, 4, 5),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location, gas_date ORDER BY requested_at DESC, payload_id DESC) AS rn
  FROM daily)
SELECT location, zone, gas_date, hours, t2m_c, wind_ms, tp_mm, requested_at AS loaded_at FROM ranked WHERE rn = 1
"""

_GRID_RECORDS_CTE = """chk AS (
  SELECT payload_id, zone, received_at, http_status, body,
         CASE WHEN json_valid(body) THEN json_type(body) END AS t_root FROM grid_payloads),
judged AS (
  SELECT *, CASE
    WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
    WHEN body IS NULL OR trim(body) = '' THEN 'empty_body'
    WHEN t_root IS DISTINCT FROM 'ARRAY' THEN 'malformed'
    WHEN NOT list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
           lambda e: json_type(e) = 'OBJECT' AND json_type(e, '$.publicationId') IS DISTINCT FROM 'NULL'
                AND json_type(e, '$.publicationId') IS NOT NULL AND json_type(e, '$.publications') = 'ARRAY'))
         THEN 'malformed'
  END AS reject FROM chk),
pubs AS (
  SELECT payload_id, zone, received_at, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS p
  FROM judged WHERE reject IS NULL),
recs AS (
  SELECT payload_id, zone, received_at, json_extract_string(p, '$.publicationId') AS publication_id,
         unnest(CAST(json_extract(p, '$.publications[*]') AS JSON[])) AS r
  FROM pubs),
rec AS (
  SELECT payload_id, zone, received_at, publication_id,
         json_extract_string(r, '$.applicableFor') AS applicable_for, json_extract_string(r, '$.value') AS raw_value
  FROM recs),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(applicable_for, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(applicable_for AS DATE) END AS day,
         TRY_CAST(raw_value AS DOUBLE) AS num
  FROM rec),
reasoned AS (
  SELECT *, CASE WHEN day IS NULL THEN 'missing_date' WHEN raw_value IS NULL THEN 'missing_value'
                 WHEN num IS NULL THEN 'bad_value' END AS reason FROM typed)"""

QUARANTINE_GRID_PAYLOADS_SQL = f"""
WITH {_GRID_RECORDS_CTE}
SELECT payload_id, zone, NULL::VARCHAR AS publication_id, NULL::VARCHAR AS applicable_for, NULL::VARCHAR AS raw_value,
       reject AS reason FROM judged WHERE reject IS NOT NULL
UNION ALL
SELECT payload_id, zone, publication_id, applicable_for, raw_value, reason FROM reasoned WHERE reason IS NOT NULL
"""

_GRID_MERGED_CTE = _GRID_RECORDS_CTE + """,
obs AS (
  SELECT zone, CAST(day AS TIMESTAMP) AS applicable_at,
         CASE publication_id WHEN 'PUBA01' THEN 'actual_demand' WHEN 'PUBA02' THEN 'demand_forecast'
              WHEN 'PUBA03' THEN 'total_supply' WHEN 'PUBA04' THEN 'linepack' ELSE publication_id END AS data_item,
         num AS value, 'mcm/d' AS unit, received_at AS created_at
  FROM reasoned WHERE reason IS NULL),
cand AS (SELECT zone, applicable_at, data_item, value, unit, created_at FROM gas_readings UNION ALL SELECT * FROM obs),
merged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY zone, applicable_at, data_item
                                 ORDER BY created_at DESC, value DESC NULLS LAST, unit DESC NULLS LAST) AS rn
    FROM cand) WHERE rn = 1)"""

BACKFILL_GRID_OBSERVATIONS_SQL = f"WITH {_GRID_MERGED_CTE} SELECT * FROM merged"

GRID_RECONCILIATION_SQL = f"""
WITH {_GRID_MERGED_CTE},
s AS (SELECT * EXCLUDE (rn) FROM (
        SELECT zone, applicable_at, data_item, value, ROW_NUMBER() OVER (PARTITION BY zone, applicable_at, data_item
               ORDER BY created_at DESC, value DESC NULLS LAST) AS rn FROM gas_readings) WHERE rn = 1),
p AS (SELECT * EXCLUDE (rn) FROM (
        SELECT zone, applicable_at, data_item, value, ROW_NUMBER() OVER (PARTITION BY zone, applicable_at, data_item
               ORDER BY created_at DESC, value DESC NULLS LAST) AS rn FROM obs) WHERE rn = 1)
SELECT COALESCE(s.zone, p.zone) AS zone, COALESCE(s.applicable_at, p.applicable_at) AS applicable_at,
       COALESCE(s.data_item, p.data_item) AS data_item, s.value AS stored_value, p.value AS payload_value,
       CASE WHEN s.zone IS NULL THEN 'missing_in_store' WHEN p.zone IS NULL THEN 'missing_in_payloads'
            WHEN (s.value IS NULL) <> (p.value IS NULL) THEN 'differs'
            WHEN ABS(s.value - p.value) > 0.005 THEN 'differs' ELSE 'match' END AS status
FROM s FULL JOIN p ON s.zone = p.zone AND s.applicable_at = p.applicable_at AND s.data_item = p.data_item
"""

_PAYLOAD_DAILY_CTE = _WEATHER_HOURS_CTE + """,
daily AS (
  SELECT payload_id, location, zone, requested_at, gas_date, CAST(COUNT(*) AS INTEGER) AS hours, AVG(t2m_c) AS t2m_c,
         AVG(wind_kmh) AS wind_ms, COALESCE(SUM(precip_mm), 0.0) AS tp_mm
  FROM hours WHERE kind = 'archive' GROUP BY 1, 2, 3, 4, 5)"""

BACKFILL_WEATHER_OBSERVED_SQL = f"""
WITH {_PAYLOAD_DAILY_CTE},
cand AS (
  SELECT run_date, location, zone, step_hours, t2m_c, wind_ms, tp_mm, msl_hpa, created_at, 0 AS is_new FROM weather
  UNION ALL
  SELECT strftime(gas_date, '%Y%m%d'), location, zone, 0, t2m_c, wind_ms, tp_mm, NULL::DOUBLE, requested_at, 1
  FROM daily)
SELECT * EXCLUDE (is_new, rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_date, location, step_hours ORDER BY created_at DESC, is_new DESC,
         t2m_c DESC NULLS LAST, wind_ms DESC NULLS LAST, tp_mm DESC NULLS LAST, msl_hpa DESC NULLS LAST) AS rn
  FROM cand) WHERE rn = 1
"""

WEATHER_RECONCILIATION_SQL = f"""
WITH {_PAYLOAD_DAILY_CTE},
p AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY location, gas_date ORDER BY requested_at DESC, payload_id DESC) AS rn
        FROM daily) WHERE rn = 1),
s AS (SELECT location, CAST(strptime(run_date, '%Y%m%d') AS DATE) AS gas_date, t2m_c, tp_mm FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY run_date, location, step_hours ORDER BY created_at DESC,
               t2m_c DESC NULLS LAST, wind_ms DESC NULLS LAST, tp_mm DESC NULLS LAST, msl_hpa DESC NULLS LAST) AS rn
        FROM weather WHERE step_hours = 0) WHERE rn = 1)
SELECT COALESCE(s.location, p.location) AS location, COALESCE(s.gas_date, p.gas_date) AS gas_date,
       s.t2m_c AS stored_t2m, p.t2m_c AS payload_t2m, s.tp_mm AS stored_tp, p.tp_mm AS payload_tp,
       CASE WHEN s.location IS NULL THEN 'missing_in_store' WHEN p.location IS NULL THEN 'missing_in_payloads'
            WHEN (s.t2m_c IS NULL) <> (p.t2m_c IS NULL) OR ABS(s.t2m_c - p.t2m_c) > 0.5
              OR (s.tp_mm IS NULL) <> (p.tp_mm IS NULL) OR ABS(s.tp_mm - p.tp_mm) > 0.5 THEN 'differs'
            ELSE 'match' END AS status
FROM s FULL JOIN p ON s.location = p.location AND s.gas_date = p.gas_date
"""

GRID_REFETCH_PLAN_SQL = f"""
WITH {_GRID_RECORDS_CTE},
b AS (SELECT MIN(range_start) AS s, MAX(range_end) AS e FROM grid_payloads),
z AS (SELECT DISTINCT zone FROM grid_payloads),
chunks AS (
  SELECT zone, CAST(m AS DATE) AS chunk_start, LEAST(last_day(CAST(m AS DATE)), e) AS chunk_end
  FROM z, b, unnest(generate_series(CAST(date_trunc('month', s) AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 MONTH))
    AS t(m)),
tried AS (
  SELECT g.zone, CAST(date_trunc('month', g.range_start) AS DATE) AS chunk_start, COUNT(*) AS attempts,
         MAX(CASE WHEN j.reject IS NULL THEN 1 ELSE 0 END) AS usable,
         arg_max(g.http_status, (g.received_at, g.payload_id)) AS last_status
  FROM grid_payloads g JOIN judged j ON g.payload_id = j.payload_id GROUP BY 1, 2)
SELECT c.zone, c.chunk_start, c.chunk_end, CAST(COALESCE(attempts, 0) AS BIGINT) AS attempts, last_status
FROM chunks c LEFT JOIN tried t ON c.zone = t.zone AND c.chunk_start = t.chunk_start
WHERE COALESCE(usable, 0) = 0
"""

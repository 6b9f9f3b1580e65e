"""Data-quality audits over the stored tables and landed payloads.

Audits are keyed aggregates.  Where a check needs whole payload bodies (repeated
fetches), the candidates are first found on a hash of the body, so full bodies are
shuffled only for payloads that really repeat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.calendar import gas_day, run_day
from zonecast.plans.accuracy import QUANTILE_ACCURACY
from zonecast.plans.features import DEFAULT_AS_OF, _as_date
from zonecast.sources.payloads import GRID_ITEMS
from zonecast.sources.tables import read_table


def observation_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Grid reading keys whose stored value changed between loads, first and last value."""
    r = read_table(spark, root, "gas_readings")
    v = F.col("value")
    return (r.groupBy("zone", "applicable_at", "data_item")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(v).alias("n_values"),
                 F.min_by(v, F.struct(v.isNull(), F.col("created_at"), v)).alias("first_value"),
                 F.max_by(v, F.struct(v.isNotNull(), F.col("created_at"), v)).alias("last_value"),
                 F.min("created_at").alias("first_loaded"), F.max("created_at").alias("last_loaded"))
            .filter(F.col("n_values") > 1)
            .select("zone", "applicable_at", "data_item", "n_rows", "n_values", "first_value", "last_value",
                    (F.col("last_value") - F.col("first_value")).alias("change"), "first_loaded", "last_loaded"))


OBSERVATION_REVISIONS_SQL = """
SELECT zone, applicable_at, data_item, COUNT(*) AS n_rows, COUNT(DISTINCT value) AS n_values,
       arg_min(value, (created_at, value)) FILTER (WHERE value IS NOT NULL) AS first_value,
       arg_max(value, (created_at, value)) FILTER (WHERE value IS NOT NULL) AS last_value,
       arg_max(value, (created_at, value)) FILTER (WHERE value IS NOT NULL)
         - arg_min(value, (created_at, value)) FILTER (WHERE value IS NOT NULL) AS change,
       MIN(created_at) AS first_loaded, MAX(created_at) AS last_loaded
FROM gas_readings GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT value) > 1
"""


def weather_late_arrivals(spark: SparkSession, root: str, limit_hours: float = 72.0) -> DataFrame:
    """Observed weather load delay per zone and month: all rows, late rows, worst delay."""
    w = read_table(spark, root, "weather").filter(F.col("step_hours") == 0)
    midnight_utc_us = F.unix_date(run_day("run_date")).cast("long") * 86_400_000_000
    delay = (F.unix_micros("created_at") - midnight_utc_us) / 3.6e9
    month = F.concat_ws("-", F.substring("run_date", 1, 4), F.substring("run_date", 5, 2))
    return (w.withColumn("_d", delay).groupBy("zone", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("all_rows"), F.count_if(F.col("_d") > limit_hours).alias("late_rows"),
                 F.max("_d").alias("max_delay_hours")))


WEATHER_LATE_ARRIVALS_SQL = """
WITH w AS (SELECT zone, substr(run_date, 1, 4) || '-' || substr(run_date, 5, 2) AS month,
                  (epoch_us(created_at) - epoch_us(CAST(strptime(run_date, '%Y%m%d') AS TIMESTAMP))) / 3.6e9 AS d
           FROM weather WHERE step_hours = 0)
SELECT zone, month, COUNT(*) AS all_rows, COUNT(*) FILTER (WHERE d > 72) AS late_rows, MAX(d) AS max_delay_hours
FROM w GROUP BY 1, 2
"""


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Observed history span, missing days, temperature-less days and repeated rows per station."""
    w = read_table(spark, root, "weather").filter(F.col("step_hours") == 0)
    per_day = (w.groupBy("location", "zone", "run_date")
               .agg(F.count(F.lit(1)).alias("_rows"), F.count("t2m_c").alias("_temps")))
    s = (per_day.groupBy("location", "zone")
         .agg(F.min(run_day("run_date")).alias("first_day"), F.max(run_day("run_date")).alias("last_day"),
              F.count(F.lit(1)).alias("days_present"), F.count_if(F.col("_temps") == 0).alias("null_temp_days"),
              F.sum("_rows").alias("_rows")))
    span = F.date_diff("last_day", "first_day") + 1
    return s.select("location", "zone", "first_day", "last_day", "days_present",
                    (span - F.col("days_present")).cast("bigint").alias("days_missing"), "null_temp_days",
                    (F.col("_rows") - F.col("days_present")).cast("bigint").alias("extra_rows"))


STATION_COVERAGE_SQL = """
WITH d AS (SELECT location, zone, run_date, COUNT(*) AS r, COUNT(t2m_c) AS t FROM weather WHERE step_hours = 0
           GROUP BY 1, 2, 3),
s AS (SELECT location, zone, MIN(CAST(strptime(run_date, '%Y%m%d') AS DATE)) AS first_day,
             MAX(CAST(strptime(run_date, '%Y%m%d') AS DATE)) AS last_day, COUNT(*) AS days_present,
             COUNT(*) FILTER (WHERE t = 0) AS null_temp_days, SUM(r) AS rws
      FROM d GROUP BY 1, 2)
SELECT location, zone, first_day, last_day, days_present,
       CAST((last_day - first_day + 1) - days_present AS BIGINT) AS days_missing, null_temp_days,
       CAST(rws - days_present AS BIGINT) AS extra_rows
FROM s
"""


def grid_gaps(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """(zone, day, item) cells with no non-null value from the zone's first reading to as_of.

    The spine is generated per zone with ``sequence`` (no cross join) and the
    present cells are removed with an anti join on the full key.
    """
    as_of = _as_date(as_of)
    r = read_table(spark, root, "gas_readings")
    first = r.groupBy("zone").agg(F.min(gas_day("applicable_at")).alias("_first")).filter(
        F.col("_first") <= F.lit(as_of))
    spine = (first.select("zone", F.explode(F.sequence("_first", F.lit(as_of))).alias("gas_date"))
             .select("zone", "gas_date", F.explode(F.array(*[F.lit(i) for i in GRID_ITEMS])).alias("data_item")))
    present = (r.filter(F.col("value").isNotNull() & F.col("data_item").isin(*GRID_ITEMS))
               .select("zone", gas_day("applicable_at").alias("gas_date"), "data_item").distinct())
    return spine.join(present, ["zone", "gas_date", "data_item"], "left_anti")


GRID_GAPS_SQL = """
WITH f AS (SELECT zone, MIN(CAST(applicable_at AS DATE)) AS first FROM gas_readings GROUP BY zone
           HAVING MIN(CAST(applicable_at AS DATE)) <= DATE '2024-06-30'),
spine AS (SELECT zone, CAST(unnest(generate_series(first, DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS gas_date
          FROM f),
items AS (SELECT unnest(['actual_demand', 'demand_forecast', 'total_supply', 'linepack']) AS data_item),
present AS (SELECT DISTINCT zone, CAST(applicable_at AS DATE) AS gas_date, data_item FROM gas_readings
            WHERE value IS NOT NULL)
SELECT s.zone, s.gas_date, i.data_item FROM spine s, items i
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.zone = s.zone AND p.gas_date = s.gas_date
                  AND p.data_item = i.data_item)
"""


def data_freshness(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Latest demand, observed-weather and forecast-run day per zone and their lag behind as_of."""
    as_of = _as_date(as_of)
    r = read_table(spark, root, "gas_readings")
    w = read_table(spark, root, "weather")
    demand = r.groupBy("zone").agg(F.max(F.when((F.col("data_item") == "actual_demand") & F.col("value").isNotNull(),
                                                gas_day("applicable_at"))).alias("last_demand_day"))
    wx = w.groupBy("zone").agg(
        F.max(F.when((F.col("step_hours") == 0) & F.col("t2m_c").isNotNull(), F.col("run_date").cast("int")))
        .cast("string").alias("_obs"),
        F.max(F.when(F.col("step_hours") > 0, F.col("run_date").cast("int"))).cast("string").alias("_fc"))
    def lag(c):
        return F.date_diff(F.lit(as_of), c).cast("int")

    return (demand.join(wx, "zone", "full")
            .select("zone", "last_demand_day", run_day("_obs").alias("last_weather_day"),
                    run_day("_fc").alias("last_forecast_run"))
            .withColumn("demand_lag_days", lag(F.col("last_demand_day")))
            .withColumn("weather_lag_days", lag(F.col("last_weather_day"))))


DATA_FRESHNESS_SQL = """
WITH d AS (SELECT zone, MAX(CASE WHEN data_item = 'actual_demand' AND value IS NOT NULL
                                 THEN CAST(applicable_at AS DATE) END) AS last_demand_day
           FROM gas_readings GROUP BY zone),
w AS (SELECT zone,
             MAX(CASE WHEN step_hours = 0 AND t2m_c IS NOT NULL THEN run_date END) AS o,
             MAX(CASE WHEN step_hours > 0 THEN run_date END) AS f
      FROM weather GROUP BY zone)
SELECT COALESCE(d.zone, w.zone) AS zone, last_demand_day,
       CAST(strptime(o, '%Y%m%d') AS DATE) AS last_weather_day, CAST(strptime(f, '%Y%m%d') AS DATE) AS last_forecast_run,
       CAST(DATE '2024-06-30' - last_demand_day AS INTEGER) AS demand_lag_days,
       CAST(DATE '2024-06-30' - CAST(strptime(o, '%Y%m%d') AS DATE) AS INTEGER) AS weather_lag_days
FROM d FULL JOIN w ON d.zone = w.zone
"""


def outage_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Republished outage ids: version count, first and latest status and capacity.

    Exact copies are dropped by a distinct whose partial aggregate collapses them
    before the shuffle, so an id republished or copied very many times does not
    send all its rows to one task; the per-id aggregate is partial as well.
    """
    o = read_table(spark, root, "outage_notices")
    distinct = o.distinct()
    cap = F.col("unavailableCapacity")
    first = F.struct(F.col("published_at"), (-cap).alias("c"))
    last = F.struct(F.col("published_at"), cap)
    return (distinct.groupBy("id")
            .agg(F.max("zone").alias("zone"), F.count(F.lit(1)).alias("versions"),
                 F.min_by("eventStatus", first).alias("first_status"), F.max_by("eventStatus", last).alias("last_status"),
                 F.min_by(cap, first).alias("first_capacity"), F.max_by(cap, last).alias("last_capacity"),
                 F.min("published_at").alias("first_published"), F.max("published_at").alias("last_published"))
            .filter(F.col("versions") > 1))


def feed_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Delivery latency per queue and UTC day: count, approximate p50 and p99, maximum."""
    m = read_table(spark, root, "feed_messages")
    lat = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1e6
    q = F.percentile_approx("latency_s", [0.5, 0.99], QUANTILE_ACCURACY)
    return (m.withColumn("latency_s", lat).groupBy("queue", F.to_date("sent_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("latency_s").alias("max_s"))
            .select("queue", "day", "n", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p99_s"), "max_s"))


def _repeats(payloads: DataFrame, source: str, subject: str, first_day: str, seen: str) -> DataFrame:
    keyed = payloads.filter(F.col("body").isNotNull())
    # Candidates by digest: only ids, keys and a 256-bit hash are shuffled here.
    digest = keyed.select("payload_id", subject, first_day, F.sha2("body", 256).alias("_h"))
    cand = (digest.groupBy(subject, first_day, "_h").agg(F.count(F.lit(1)).alias("_c"))
            .filter(F.col("_c") > 1).drop("_c"))
    cand_ids = digest.join(cand, [subject, first_day, "_h"], "left_semi").select("payload_id")
    # Exact byte-for-byte grouping, over the repeating payloads only.
    return (keyed.join(cand_ids, "payload_id", "left_semi")
            .groupBy(subject, first_day, "body")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("payload_id").alias("first_id"),
                 F.min(seen).alias("first_seen"), F.max(seen).alias("last_seen"))
            .filter(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), F.col(subject).alias("subject"),
                    F.col(first_day).alias("first_day"), "copies", "first_id", "first_seen", "last_seen"))


def repeated_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads fetched more than once with an identical body, grid and weather alike."""
    grid = _repeats(read_table(spark, root, "grid_payloads"), "grid", "zone", "range_start", "received_at")
    wp = read_table(spark, root, "weather_payloads").withColumn("_lk", F.concat_ws("\u0000", "location", "kind"))
    wx = _repeats(wp, "weather", "_lk", "first_day", "requested_at").withColumn(
        "subject", F.split_part("subject", F.lit("\u0000"), F.lit(1)))
    return grid.unionByName(wx)


REPEATED_PAYLOADS_SQL = """
SELECT 'grid' AS source, zone AS subject, range_start AS first_day, COUNT(*) AS copies, MIN(payload_id) AS first_id,
       MIN(received_at) AS first_seen, MAX(received_at) AS last_seen
FROM grid_payloads WHERE body IS NOT NULL GROUP BY zone, range_start, body HAVING COUNT(*) > 1
UNION ALL
SELECT 'weather', location, first_day, COUNT(*), MIN(payload_id), MIN(requested_at), MAX(requested_at)
FROM weather_payloads WHERE body IS NOT NULL GROUP BY location, kind, first_day, body HAVING COUNT(*) > 1
"""

OUTAGE_REVISIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM outage_notices)
SELECT id, MAX(zone) AS zone, COUNT(*) AS versions,
       arg_min_null(eventStatus, published_at) AS first_status,
       arg_max_null(eventStatus, published_at) AS last_status,
       arg_min_null(unavailableCapacity, published_at) AS first_capacity,
       arg_max_null(unavailableCapacity, published_at) AS last_capacity,
       MIN(published_at) AS first_published, MAX(published_at) AS last_published
FROM d GROUP BY id HAVING COUNT(*) > 1
"""

"""Landed API payloads: parse, validate and flatten with fixed schemas.

Payload bodies are JSON text stored next to their request metadata.  Parsing is
``from_json`` with an explicit schema, per row and inside the scan's stage; the
explode that flattens arrays runs in the same task, so a payload is never moved
before it is reduced to rows.  Each check yields a reject reason instead of an
exception, so one bad payload never stops the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grid publication ids and the observation item each one carries.
GRID_ITEM_BY_PUBLICATION = {
    "PUBA01": "actual_demand",
    "PUBA02": "demand_forecast",
    "PUBA03": "total_supply",
    "PUBA04": "linepack",
}
GRID_ITEMS = ["actual_demand", "demand_forecast", "total_supply", "linepack"]
GRID_UNIT = "mcm/d"

GRID_BODY_SCHEMA = (
    "array<struct<publicationId: string, publicationObjectName: string, "
    "publications: array<struct<applicableFor: string, value: string, generatedTimeStamp: string>>>>"
)
WEATHER_BODY_SCHEMA = (
    "struct<timezone: string, hourly: struct<time: array<string>, temperature_2m: array<string>, "
    "windspeed_10m: array<string>, precipitation: array<string>>, _corrupt_record: string>"
)
_JSON_OPTS = {"columnNameOfCorruptRecord": "_corrupt_record"}
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _item_of(publication_id: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in GRID_ITEM_BY_PUBLICATION.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, publication_id), publication_id)


def _number(text: Column) -> Column:
    """A decimal number, or null for any other text, also for words such as NaN that a cast would take."""
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))


# ---------------------------------------------------------------- grid payloads

def parse_grid_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``pubs`` (parsed body) and ``reject`` (payload-level reason or null).

    Reasons, first that applies: 'http_status' (not 200), 'empty_body' (null or
    empty), 'malformed' (not a JSON array of objects that each carry a
    publicationId and a publications array).  An empty array is accepted.
    """
    pubs = F.from_json("body", GRID_BODY_SCHEMA)
    body_is_array = F.ltrim(F.col("body")).startswith("[")
    bad_element = F.exists("pubs", lambda p: p.publicationId.isNull() | p.publications.isNull())
    reject = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "http_status")
              .when(F.col("body").isNull() | (F.col("body") == ""), "empty_body")
              .when(~body_is_array | F.col("pubs").isNull() | bad_element, "malformed"))
    return payloads.withColumn("pubs", pubs).withColumn("reject", reject)


def grid_records(parsed: DataFrame) -> DataFrame:
    """One row per publication record of accepted payloads, with its record-level reason.

    Reasons, first that applies: 'missing_date' (applicableFor null, empty or not a
    yyyy-MM-dd date), 'missing_value' (value null), 'bad_value' (not a number).
    """
    rec = (parsed.filter(F.col("reject").isNull())
           .select("payload_id", "zone", "received_at", F.explode("pubs").alias("p"))
           .select("payload_id", "zone", "received_at",
                   F.col("p.publicationId").alias("publication_id"),
                   F.explode("p.publications").alias("r"))
           .select("payload_id", "zone", "received_at", "publication_id",
                   F.col("r.applicableFor").alias("applicable_for"),
                   F.col("r.value").alias("raw_value")))
    day = F.when(F.col("applicable_for").rlike(_DATE_TEXT), F.try_to_date("applicable_for", "yyyy-MM-dd"))
    num = _number(F.col("raw_value"))
    reason = (F.when(day.isNull(), "missing_date")
              .when(F.col("raw_value").isNull(), "missing_value")
              .when(num.isNull(), "bad_value"))
    return rec.withColumn("day", day).withColumn("num", num).withColumn("reason", reason)


def grid_observations(payloads: DataFrame) -> DataFrame:
    """Accepted publication records as gas_readings rows (created_at = received_at)."""
    rec = grid_records(parse_grid_payloads(payloads)).filter(F.col("reason").isNull())
    return rec.select(
        "zone",
        F.to_timestamp_ntz(F.col("day")).alias("applicable_at"),
        _item_of(F.col("publication_id")).alias("data_item"),
        F.col("num").alias("value"),
        F.lit(GRID_UNIT).alias("unit"),
        F.col("received_at").alias("created_at"),
    )


def grid_rejects(payloads: DataFrame) -> DataFrame:
    """Rejected payloads and dropped records, each with its reason."""
    parsed = parse_grid_payloads(payloads)
    bad_payloads = parsed.filter(F.col("reject").isNotNull()).select(
        "payload_id", "zone", F.lit(None).cast("string").alias("publication_id"),
        F.lit(None).cast("string").alias("applicable_for"), F.lit(None).cast("string").alias("raw_value"),
        F.col("reject").alias("reason"))
    bad_records = grid_records(parsed).filter(F.col("reason").isNotNull()).select(
        "payload_id", "zone", "publication_id", "applicable_for", "raw_value", "reason")
    return bad_payloads.unionByName(bad_records)


def grid_payload_usable(payloads: DataFrame) -> DataFrame:
    """Payload metadata with ``usable`` = accepted at payload level."""
    return parse_grid_payloads(payloads).select(
        "payload_id", "zone", "range_start", "range_end", "received_at", "http_status",
        F.col("reject").isNull().alias("usable"))


# ------------------------------------------------------------- weather payloads

def parse_weather_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``h`` (parsed hourly arrays) and ``reject`` (reason or null).

    Reasons, first that applies: 'malformed' (not a JSON object with an hourly
    object), 'missing_array' (time, temperature_2m or windspeed_10m missing, or
    precipitation for archive payloads), 'length_mismatch' (required arrays of
    different lengths).  Null elements and repeated hours are accepted; an element
    that is not a number counts as null.
    """
    j = F.from_json("body", WEATHER_BODY_SCHEMA, _JSON_OPTS)
    h = F.col("j.hourly")
    archive = F.col("kind") == "archive"
    missing = (h.time.isNull() | h.temperature_2m.isNull() | h.windspeed_10m.isNull()
               | (archive & h.precipitation.isNull()))
    n = F.size(h.time)
    mismatch = ((F.size(h.temperature_2m) != n) | (F.size(h.windspeed_10m) != n)
                | (archive & (F.size(h.precipitation) != n)))
    reject = (F.when(F.col("j").isNull() | F.col("j._corrupt_record").isNotNull() | h.isNull(), "malformed")
              .when(missing, "missing_array")
              .when(mismatch, "length_mismatch"))
    return (payloads.withColumn("j", j)
            .withColumn("reject", reject)
            .withColumn("h", F.col("j.hourly"))
            .drop("j"))


def weather_rejects(payloads: DataFrame) -> DataFrame:
    return (parse_weather_payloads(payloads).filter(F.col("reject").isNotNull())
            .select("payload_id", "location", "zone", "kind", F.col("reject").alias("reason")))


def weather_hours(payloads: DataFrame) -> DataFrame:
    """One row per array position of every accepted payload (archive and forecast).

    precip_mm is null for forecasts; repeated local hours on clock-change days stay
    separate rows; a repeated fetch gives its own rows under its payload_id.
    """
    parsed = parse_weather_payloads(payloads).filter(F.col("reject").isNull())
    precip = F.when(F.col("kind") == "archive", F.col("h.precipitation")).otherwise(
        F.array_repeat(F.lit(None).cast("string"), F.size("h.time")))
    zipped = F.arrays_zip(F.col("h.time").alias("t"), F.col("h.temperature_2m").alias("temp"),
                          F.col("h.windspeed_10m").alias("wind"), precip.alias("rain"))
    return (parsed.select("payload_id", "location", "zone", "kind", "requested_at",
                          F.posexplode(zipped).alias("position", "v"))
            .select("payload_id", F.col("position").cast("int").alias("position"), "location", "zone", "kind",
                    F.col("v.t").alias("local_time"),
                    F.try_to_date(F.substring("v.t", 1, 10), "yyyy-MM-dd").alias("gas_date"),
                    _number(F.col("v.temp")).alias("t2m_c"), _number(F.col("v.wind")).alias("wind_kmh"),
                    _number(F.col("v.rain")).alias("precip_mm"), "requested_at"))


def payload_daily_rows(payloads: DataFrame) -> DataFrame:
    """Accepted archive payloads rolled up per payload, station and day.

    t2m_c and wind_ms are means of non-null hours (wind as given, no unit change),
    tp_mm the sum of non-null rain or 0, hours the number of hour positions.
    Hours without a day are left out.
    """
    hours = weather_hours(payloads.filter(F.col("kind") == "archive")).filter(F.col("gas_date").isNotNull())
    return (hours.groupBy("payload_id", "location", "zone", "requested_at", "gas_date")
            .agg(F.count(F.lit(1)).cast("int").alias("hours"),
                 F.avg("t2m_c").alias("t2m_c"),
                 F.avg("wind_kmh").alias("wind_ms"),
                 F.coalesce(F.sum("precip_mm"), F.lit(0.0)).alias("tp_mm")))


# Reference SQL (DuckDB) shared by the payload jobs' tests, as CTE text.  JSON checks are guarded by
# json_valid, since DuckDB's JSON functions raise on malformed text.
WEATHER_CHECKS_CTE = """chk AS (
  SELECT payload_id, location, zone, kind, requested_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) END AS t_root,
         CASE WHEN json_valid(body) THEN json_type(body, '$.hourly') END AS t_h,
         CASE WHEN json_valid(body) THEN json_type(body, '$.hourly.time') END AS t_time,
         CASE WHEN json_valid(body) THEN json_type(body, '$.hourly.temperature_2m') END AS t_temp,
         CASE WHEN json_valid(body) THEN json_type(body, '$.hourly.windspeed_10m') END AS t_wind,
         CASE WHEN json_valid(body) THEN json_type(body, '$.hourly.precipitation') END AS t_rain,
         CASE WHEN json_valid(body) THEN json_array_length(body, '$.hourly.time') END AS n_time,
         CASE WHEN json_valid(body) THEN json_array_length(body, '$.hourly.temperature_2m') END AS n_temp,
         CASE WHEN json_valid(body) THEN json_array_length(body, '$.hourly.windspeed_10m') END AS n_wind,
         CASE WHEN json_valid(body) THEN json_array_length(body, '$.hourly.precipitation') END AS n_rain
  FROM weather_payloads),
judged AS (
  SELECT *, CASE
    WHEN t_root IS DISTINCT FROM 'OBJECT' OR t_h IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN t_time IS DISTINCT FROM 'ARRAY' OR t_temp IS DISTINCT FROM 'ARRAY' OR t_wind IS DISTINCT FROM 'ARRAY'
         OR (kind = 'archive' AND t_rain IS DISTINCT FROM 'ARRAY') THEN 'missing_array'
    WHEN n_temp <> n_time OR n_wind <> n_time OR (kind = 'archive' AND n_rain <> n_time) THEN 'length_mismatch'
  END AS reason FROM chk)"""

WEATHER_HOURS_CTE = WEATHER_CHECKS_CTE + """,
arr AS (
  SELECT payload_id, location, zone, kind, requested_at,
         CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS temp,
         CAST(json_extract(body, '$.hourly.windspeed_10m') AS DOUBLE[]) AS wind,
         CASE WHEN kind = 'archive' THEN CAST(json_extract(body, '$.hourly.precipitation') AS DOUBLE[]) END AS rain
  FROM judged WHERE reason IS NULL),
pos AS (SELECT *, unnest(range(len(t))) AS i FROM arr),
hours AS (
  SELECT payload_id, CAST(i AS INTEGER) AS position, location, zone, kind, t[i + 1] AS local_time,
         TRY_CAST(substr(t[i + 1], 1, 10) AS DATE) AS gas_date, temp[i + 1] AS t2m_c, wind[i + 1] AS wind_kmh,
         rain[i + 1] AS precip_mm, requested_at
  FROM pos)"""


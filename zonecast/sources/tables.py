"""Fixed schemas and readers for the stored tables.

Every table is read with an explicit schema, so a scan never infers types and a
drifting file fails loudly instead of changing a column's type downstream.
Tables live as Parquet under one root folder, one ``<name>.parquet`` each.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # daily weather per station: observed (step_hours 0) and forecast runs
    "weather": T.StructType([
        T.StructField("run_date", T.StringType()),          # yyyyMMdd
        T.StructField("location", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("step_hours", T.IntegerType()),
        T.StructField("t2m_c", T.DoubleType()),
        T.StructField("wind_ms", T.DoubleType()),
        T.StructField("tp_mm", T.DoubleType()),
        T.StructField("msl_hpa", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    # grid observations, one value per zone, time and item
    "gas_readings": T.StructType([
        T.StructField("zone", T.StringType()),
        T.StructField("applicable_at", T.TimestampNTZType()),
        T.StructField("data_item", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "grid_payloads": T.StructType([
        T.StructField("payload_id", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("range_start", T.DateType()),
        T.StructField("range_end", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "weather_payloads": T.StructType([
        T.StructField("payload_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("body", T.StringType()),
    ]),
    "outage_notices": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("eventStatus", T.StringType()),
        T.StructField("isArchived", T.StringType()),
        T.StructField("unavailableCapacity", T.DoubleType()),
        T.StructField("eventStart", T.TimestampNTZType()),
        T.StructField("eventStop", T.TimestampNTZType()),
        T.StructField("affectedAssetName", T.StringType()),
        T.StructField("remarks", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]),
    "demand_forecasts": T.StructType([
        T.StructField("forecast_date", T.DateType()),
        T.StructField("zone", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("forecast_demand_mcm", T.DoubleType()),
        T.StructField("hdd", T.DoubleType()),
        T.StructField("avg_wind_ms", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "model_evaluations": T.StructType([
        T.StructField("model", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("rmse_mcm", T.DoubleType()),
        T.StructField("mae_mcm", T.DoubleType()),
        T.StructField("mape_pct", T.DoubleType()),
        T.StructField("train_rmse_mcm", T.DoubleType()),
        T.StructField("cv_rmse_mcm", T.DoubleType()),
        T.StructField("cv_rmse_std", T.DoubleType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("train_rows", T.IntegerType()),
        T.StructField("test_rows", T.IntegerType()),
    ]),
    "model_versions": T.StructType([
        T.StructField("model_name", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("artifact_uri", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
    ]),
    "feed_messages": T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("queue", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("redelivered", T.BooleanType()),
        T.StructField("body", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its fixed schema.

    Gas days, UTC days of load times and the ISO texts the jobs publish are all
    defined in UTC, so reading a table pins the session time zone to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def read_optional_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a table that may not exist yet: a missing path reads as no rows.

    Only a missing path is forgiven; any other read error (bad files, wrong
    types, permissions) still fails the job.
    """
    try:
        df = read_table(spark, root, name)
        df.schema  # resolves the relation, which lists the path
        return df
    except AnalysisException as exc:
        if (exc.getCondition() or "") == "PATH_NOT_FOUND":
            return empty_table(spark, name)
        raise


def read_jdbc_table(spark: SparkSession, url: str, name: str, dbtable: str | None = None,
                    properties: dict[str, str] | None = None, partition_column: str | None = None,
                    lower_bound=None, upper_bound=None, num_partitions: int | None = None) -> DataFrame:
    """Read a stored table from a SQL database and conform it to the fixed schema.

    Give ``partition_column`` with bounds and ``num_partitions`` to read in
    parallel ranges; without them the table is read by a single task.
    """
    from pyspark.sql import functions as F

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable or name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 1)))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])

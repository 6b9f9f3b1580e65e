"""Training rows per zone: profile, chronological split, CV folds, scaling, sequences.

All of these start from the complete rows of the daily feature table and use
windows partitioned by zone, ordered by gas day.  A zone's partition holds one
row per day of its history, so its size is bounded by the calendar, not by the
volume of raw readings behind it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.calendar import FEATURE_COLUMNS, TARGET_COLUMN
from zonecast.operators.splits import (
    MIN_TRAIN_ROWS, chronological_split as split_roles, complete_rows, cv_fold_rows, index_rows, train_size,
)
from zonecast.plans.features import DEFAULT_AS_OF, _as_date, daily_features, horizon_features

SEQUENCE_STEPS = 14


def indexed_complete_rows(features: DataFrame) -> DataFrame:
    """Complete feature rows with row_index and n per zone."""
    return index_rows(complete_rows(features))


def build_training_profile(features: DataFrame, split: float = 0.8) -> DataFrame:
    complete = F.col("demand_mcm").isNotNull()
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    prof = features.groupBy("zone").agg(
        F.count_if(complete).alias("n_rows"),
        F.min(F.when(complete, F.col("gas_date"))).alias("first_date"),
        F.max(F.when(complete, F.col("gas_date"))).alias("last_date"))
    tr = train_size(F.col("n_rows"), split).cast("bigint")
    return prof.select("zone", "n_rows", "first_date", "last_date", tr.alias("train_rows"),
                       (F.col("n_rows") - tr).alias("test_rows"),
                       (F.col("n_rows") >= MIN_TRAIN_ROWS).alias("qualifies"))


def training_profile(spark: SparkSession, root: str) -> DataFrame:
    """Complete rows, date range, split sizes and the 60-row guard per zone."""
    return build_training_profile(daily_features(spark, root))


def chronological_split(spark: SparkSession, root: str, split: float = 0.8) -> DataFrame:
    """Each complete row labelled train or test by date order within its zone."""
    rows = split_roles(indexed_complete_rows(daily_features(spark, root)), split)
    return rows.select("zone", "gas_date", "row_index", "role")


def cv_folds(spark: SparkSession, root: str, n_splits: int = 5) -> DataFrame:
    """Five expanding-window folds per zone: train rows and validation rows of each fold."""
    rows = cv_fold_rows(indexed_complete_rows(daily_features(spark, root)), n_splits)
    return rows.select("zone", F.col("fold").cast("int").alias("fold"), "gas_date", "role")


def standardise(rows: DataFrame, split: float = 0.8) -> DataFrame:
    """Z-scores of the six inputs using each zone's train-row mean and population deviation.

    The statistics are a per-zone aggregate over train rows, joined back by zone;
    a zero deviation scales by 1.
    """
    labelled = split_roles(rows, split)
    stats = (labelled.filter(F.col("role") == "train").groupBy("zone")
             .agg(*[F.avg(c).alias(f"_m_{c}") for c in FEATURE_COLUMNS],
                  *[F.stddev_pop(c).alias(f"_s_{c}") for c in FEATURE_COLUMNS]))
    out = labelled.join(stats, "zone", "inner")
    zs = []
    for c in FEATURE_COLUMNS:
        sd = F.when(F.col(f"_s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{c}"))
        zs.append(((F.col(c) - F.col(f"_m_{c}")) / sd).alias(f"{c}_z"))
    return out.select("zone", "gas_date", "role", *zs)


def standardise_inputs(spark: SparkSession, root: str, split: float = 0.8) -> DataFrame:
    """The six model inputs as z-scores from each zone's training-row statistics."""
    return standardise(indexed_complete_rows(daily_features(spark, root)), split)


def _step_vector():
    return F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])


def build_sequences(rows: DataFrame, steps: int = SEQUENCE_STEPS) -> DataFrame:
    """For each complete row with ``steps`` earlier rows: those rows' inputs, oldest first."""
    w = Window.partitionBy("zone").orderBy("gas_date").rowsBetween(-steps, -1)
    seq = rows.withColumn("sequence", F.collect_list(_step_vector()).over(w))
    return (seq.filter(F.size("sequence") == steps)
            .select("zone", "gas_date", "sequence", F.col(TARGET_COLUMN).alias("target")))


def lstm_sequences(spark: SparkSession, root: str) -> DataFrame:
    """14-step input sequences with the next target per zone."""
    return build_sequences(complete_rows(daily_features(spark, root)))


def build_scoring_context(features: DataFrame, horizon: DataFrame, as_of: dt.date,
                          steps: int = SEQUENCE_STEPS) -> DataFrame:
    """Horizon rows, each with the ``steps`` rows before it after prepending observed context.

    Context is the zone's last ``steps`` complete rows up to as_of (a ranked window
    limited per partition); zones with fewer rows give nothing.
    """
    hist = complete_rows(features).filter(F.col("gas_date") <= F.lit(as_of))
    last = Window.partitionBy("zone").orderBy(F.desc("gas_date"))
    ctx = (hist.withColumn("_k", F.row_number().over(last)).filter(F.col("_k") <= steps)
           .select("zone", "gas_date", *FEATURE_COLUMNS, F.lit(True).alias("_ctx")))
    full = ctx.groupBy("zone").agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") == steps).select("zone")
    cond = None
    for c in FEATURE_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    hz = horizon.filter(cond).select("zone", "gas_date", *FEATURE_COLUMNS, F.lit(False).alias("_ctx"))
    both = ctx.unionByName(hz).join(full, "zone", "left_semi")
    w = Window.partitionBy("zone").orderBy("gas_date").rowsBetween(-steps, -1)
    return (both.withColumn("sequence", F.collect_list(_step_vector()).over(w))
            .filter(~F.col("_ctx")).select("zone", "gas_date", "sequence"))


def lstm_scoring_context(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF,
                         n: int = 7) -> DataFrame:
    """Each horizon row with the 14 rows before it, after the zone's latest observed rows."""
    as_of = _as_date(as_of)
    return build_scoring_context(daily_features(spark, root), horizon_features(spark, root, as_of, n), as_of)


_COMPLETE_CTE = """c AS (SELECT * FROM f WHERE hdd IS NOT NULL AND avg_wind_ms IS NOT NULL AND linepack IS NOT NULL
  AND day_of_week IS NOT NULL AND is_weekend IS NOT NULL AND month IS NOT NULL AND demand_mcm IS NOT NULL),
i AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY zone ORDER BY gas_date) - 1 AS INTEGER) AS row_index,
             COUNT(*) OVER (PARTITION BY zone) AS n FROM c)"""


def with_complete_rows_sql(body: str, more_ctes: str = "") -> str:
    """Prefix a query with CTEs: ``f`` daily features, ``c`` complete rows, ``i`` indexed complete rows."""
    from zonecast.plans.features import DAILY_FEATURES_SQL
    extra = f", {more_ctes}" if more_ctes else ""
    return f"WITH f AS ({DAILY_FEATURES_SQL}), {_COMPLETE_CTE}{extra} {body}"


TRAINING_PROFILE_SQL = with_complete_rows_sql("""
SELECT f.zone, COUNT(i.zone) AS n_rows, MIN(i.gas_date) AS first_date, MAX(i.gas_date) AS last_date,
       CAST(FLOOR(COUNT(i.zone) * 0.8) AS BIGINT) AS train_rows,
       COUNT(i.zone) - CAST(FLOOR(COUNT(i.zone) * 0.8) AS BIGINT) AS test_rows, COUNT(i.zone) >= 60 AS qualifies
FROM f LEFT JOIN i ON f.zone = i.zone AND f.gas_date = i.gas_date GROUP BY f.zone
""")

CHRONOLOGICAL_SPLIT_SQL = with_complete_rows_sql("""
SELECT zone, gas_date, row_index, CASE WHEN row_index < FLOOR(n * 0.8) THEN 'train' ELSE 'test' END AS role FROM i
""")

CV_FOLDS_SQL = with_complete_rows_sql("""
SELECT zone, CAST(k.fold AS INTEGER) AS fold, gas_date,
       CASE WHEN row_index < n - (6 - k.fold) * (n // 6) THEN 'train' ELSE 'validate' END AS role
FROM i, range(1, 6) k(fold) WHERE n >= 6 AND row_index < n - (5 - k.fold) * (n // 6)
""")

_SPLIT_STATS_CTES = """r AS (SELECT *, CASE WHEN row_index < FLOOR(n * 0.8) THEN 'train' ELSE 'test' END AS role FROM i),
s AS (SELECT zone, AVG(hdd) mh, AVG(avg_wind_ms) mw, AVG(linepack) ml, AVG(day_of_week) md, AVG(is_weekend) me,
             AVG(month) mm, STDDEV_POP(hdd) sh, STDDEV_POP(avg_wind_ms) sw, STDDEV_POP(linepack) sl,
             STDDEV_POP(day_of_week) sd, STDDEV_POP(is_weekend) se, STDDEV_POP(month) sm
      FROM r WHERE role = 'train' GROUP BY zone)"""

STANDARDISE_INPUTS_SQL = with_complete_rows_sql("""
SELECT r.zone, gas_date, role,
       (hdd - mh) / CASE WHEN sh = 0 THEN 1 ELSE sh END AS hdd_z,
       (avg_wind_ms - mw) / CASE WHEN sw = 0 THEN 1 ELSE sw END AS avg_wind_ms_z,
       (linepack - ml) / CASE WHEN sl = 0 THEN 1 ELSE sl END AS linepack_z,
       (day_of_week - md) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS day_of_week_z,
       (is_weekend - me) / CASE WHEN se = 0 THEN 1 ELSE se END AS is_weekend_z,
       (month - mm) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS month_z
FROM r JOIN s ON r.zone = s.zone
""", _SPLIT_STATS_CTES)

_SEQUENCE_VECTOR = ("[CAST(hdd AS DOUBLE), CAST(avg_wind_ms AS DOUBLE), CAST(linepack AS DOUBLE), "
                    "CAST(day_of_week AS DOUBLE), CAST(is_weekend AS DOUBLE), CAST(month AS DOUBLE)]")

LSTM_SEQUENCES_SQL = with_complete_rows_sql(f"""
SELECT zone, gas_date, sequence, target FROM (
  SELECT zone, gas_date, demand_mcm AS target,
         list({_SEQUENCE_VECTOR}) OVER (PARTITION BY zone ORDER BY gas_date
           ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS sequence
  FROM c) WHERE len(sequence) = 14
""")


def _scoring_context_sql() -> str:
    from zonecast.plans.features import HORIZON_FEATURES_SQL
    return with_complete_rows_sql(f"""
SELECT zone, gas_date, sequence FROM (
  SELECT zone, gas_date, ctx,
         list({_SEQUENCE_VECTOR}) OVER (PARTITION BY zone ORDER BY gas_date
           ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS sequence
  FROM (SELECT zone, gas_date, hdd, avg_wind_ms, linepack, day_of_week, is_weekend, month, 1 AS ctx FROM last14
        UNION ALL
        SELECT zone, gas_date, hdd, avg_wind_ms, linepack, day_of_week, is_weekend, month, 0 FROM hz
        WHERE zone IN (SELECT zone FROM last14 GROUP BY zone HAVING COUNT(*) = 14)))
WHERE ctx = 0
""", f"""last14 AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY zone ORDER BY gas_date DESC) AS k FROM c
  WHERE gas_date <= DATE '2024-06-30') WHERE k <= 14),
hz AS (SELECT * FROM ({HORIZON_FEATURES_SQL}) WHERE hdd IS NOT NULL AND avg_wind_ms IS NOT NULL
       AND linepack IS NOT NULL AND day_of_week IS NOT NULL AND is_weekend IS NOT NULL AND month IS NOT NULL)""")


LSTM_SCORING_CONTEXT_SQL = _scoring_context_sql()

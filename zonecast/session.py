"""Session helpers: the settings every job of the package expects."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Gas days are calendar dates and load times are UTC,
# so the session time zone must be UTC; AQE coalesces small shuffles and splits
# skewed join partitions (one zone can hold a large share of the weather rows).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",   # drop checkpoints that nothing refers to any more
}


def build_session(master: str | None = None, app_name: str = "zonecast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on, on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Jobs that keep streaming progress or stage tables write under it; on a
    cluster it must be shared storage, so it is never invented.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; give it to build_session(conf=...), as shared storage on a cluster")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the checkpoint root."""
    import uuid
    return f"{checkpoint_root(spark)}/zonecast/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors for jobs that run Python there.

    The package folder is zipped once per application on the Spark driver and
    added with ``addPyFile``, which Spark serves to every executor, also ones
    that join later.  Where the package is already installed on the executors or
    submitted with ``--py-files``, set ``spark.zonecast.shipPackage=false``.
    """
    import os
    import shutil
    import tempfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or spark.conf.get("spark.zonecast.shipPackage", "true").lower() == "false":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="zonecast-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "zonecast"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df):
    """Checkpoint a DataFrame that several branches of a job reuse.

    Used for the per-zone daily rows that model jobs read many times: the raw
    tables are scanned once, the rows are written to the shared checkpoint
    folder and the lineage is cut there, so a lost executor re-reads the written
    rows instead of re-deriving them from raw data.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/zonecast/rdd")
    return df.checkpoint(eager=True)

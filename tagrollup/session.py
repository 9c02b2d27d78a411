"""Session settings the jobs rely on, and the shared scratch location.

Every job works on UTC instants and relies on ANSI casts failing loudly, so
the session must run in UTC with ANSI mode on.  Scratch data (checkpoints,
intermediate tables, stream state) lives under the cluster's shared
``spark.checkpoint.dir`` so that a lost executor never takes it along.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Adaptive execution joins small parts but splits no keyed ones, so it starts from many. Up to 200, writers need not sort.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Compressed feed lines grow many times when read, and a task sorts all of its own.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Folders of many small files: a task lists many of them instead of one each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "tagrollup",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job needs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a directory set earlier through
    ``setCheckpointDir``).  A job that needs scratch space fails when the
    cluster names none, rather than falling back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for scratch data")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint location."""
    return f"{checkpoint_root(spark)}/tagrollup-{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Used where one result feeds both a write and the returned rows, so it is
    computed once and survives the loss of any executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Materialise a DataFrame as Parquet in the shared scratch folder.

    For large results that are read more than once: smaller than a checkpoint, and readers skip columns.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

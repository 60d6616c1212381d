"""Session helpers: a local session for tests and scripts, shared folders for checkpoints and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app: str = "thermalake", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution and no web UI, for tests and single-machine runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the warehouse, which is shared storage on a cluster,
    is registered; a machine-local temporary folder is never used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir().rstrip("/")


def output_folder(spark: SparkSession, job: str) -> str:
    """The folder under the warehouse where a job leaves its files; each run replaces those of the last."""
    return f"{warehouse_dir(spark)}/thermalake_output/{job}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the warehouse for one run of a job's file outputs."""
    return f"{warehouse_dir(spark)}/thermalake_runs/{job}/{uuid.uuid4().hex[:12]}"


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def materialize(df, label: str = "table"):
    """Write ``df`` once as Parquet in the checkpoint folder and read it back.

    This cuts the lineage: later passes read the written table instead of recomputing the plan, and
    an executor lost afterwards costs no recomputation. (A DataFrame ``checkpoint()`` computes its plan
    twice unless it is also cached.)
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)

"""A target table in versions: a load prepares the next one beside the current one, and one step switches readers.

Readers use a view. Behind it lies a table whose day partitions point to folders: those of days that a load leaves
alone are shared with the version before, so only the reloaded days are written. The view's definition names the
version's table and its metadata (the folders and row counts of its days, and the list of all versions). Replacing the
view is therefore the only step that readers can notice, and a load that fails before it changes nothing for them.
Superseded tables and folders stay for readers that began with them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalake.operators.loads import HIVE_NULL_PARTITION, PARTITION_COLUMN, TARGET_COLUMNS, TARGET_DDL

DAYS = "day DATE, folder STRING, rows BIGINT"
VERSIONS = "version INT, delivered_on DATE, removed BIGINT, inserted BIGINT, rows BIGINT"


def _write_days(rows: DataFrame, folder: str) -> list[tuple]:
    """Write conformed rows to a new place under ``folder``; returns its days as rows of ``DAYS``."""
    spark, place = rows.sparkSession, f"{folder}/data-{uuid.uuid4().hex[:12]}"
    rows.select(*TARGET_COLUMNS).hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).parquet(place)
    counts = spark.read.schema(TARGET_DDL).parquet(place).groupBy(PARTITION_COLUMN).count().collect()
    return [(r[0], f"{place}/{PARTITION_COLUMN}={r[0] or HIVE_NULL_PARTITION}", r[1]) for r in counts]


def _publish(spark: SparkSession, view: str, folder: str, days: list[tuple], versions: list[tuple]) -> None:
    """Make a table of the given day folders and let the view read it from now on."""
    name = uuid.uuid4().hex[:12]
    table, metadata = f"{view}_{name}", f"{folder}/metadata-{name}"
    spark.sql(f"CREATE TABLE {table} ({TARGET_DDL}) USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{folder}/table-{name}'")
    if days:
        value = lambda day: f"DATE'{day}'" if day else "NULL"
        places = [f"PARTITION ({PARTITION_COLUMN} = {value(day)}) LOCATION '{place}'" for day, place, _ in days]
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(places)}")
    spark.createDataFrame(days, DAYS).coalesce(1).write.parquet(f"{metadata}/days")
    spark.createDataFrame(versions, VERSIONS).coalesce(1).write.parquet(f"{metadata}/versions")
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('folder' = '{folder}', 'metadata' = '{metadata}') AS SELECT {', '.join(TARGET_COLUMNS)} FROM {table}")


def _property(spark: SparkSession, view: str, name: str) -> str:
    return spark.sql(f"SHOW TBLPROPERTIES {view} ('{name}')").first()["value"]


def create_versions(rows: DataFrame, view: str, folder: str) -> None:
    """Start ``view`` with conformed rows as version 0; its data will lie under ``folder``, which must be new."""
    days = _write_days(rows, folder)
    _publish(rows.sparkSession, view, folder, days, [(0, None, 0, 0, sum(d[2] for d in days))])


def load_version(rows: DataFrame, view: str, cutoff: dt.date, delivered_on: dt.date | None = None) -> None:
    """Reload the days from ``cutoff`` on with conformed rows, as the next version.

    Rows before the cutoff and undated ones are not taken; a window without rows is still cleared. Two loads of one
    view must not run at once.
    """
    spark = rows.sparkSession
    folder, versions = _property(spark, view, "folder"), versions_of(spark, view).orderBy("version").collect()
    known = [tuple(r) for r in spark.read.parquet(f"{_property(spark, view, 'metadata')}/days").collect()]
    kept = [d for d in known if d[0] is None or d[0] < cutoff]
    new = _write_days(rows.where(F.col(PARTITION_COLUMN) >= F.lit(cutoff)), folder)
    removed, inserted = (sum(d[2] for d in days) for days in ([d for d in known if d not in kept], new))
    last = versions[-1]
    _publish(spark, view, folder, kept + new, [*map(tuple, versions), (last.version + 1, delivered_on, removed, inserted, last.rows - removed + inserted)])


def versions_of(spark: SparkSession, view: str) -> DataFrame:
    """``version, delivered_on, removed, inserted, rows`` of the current version and all before it."""
    return spark.read.schema(VERSIONS).parquet(f"{_property(spark, view, 'metadata')}/versions")

"""Loads into a table of an external relational database over JDBC.

The target has ``id text, room_id text, noted_date date, temp numeric, out_in text`` and no key. Rows are
written by the executors (``df.write.jdbc``, batched, one connection per partition); the DDL and the
window delete are single statements sent from the Spark driver through the JDBC driver manager.

* ``jdbc_full_load`` validates the batch, creates the table when absent, then overwrites it with
  ``truncate=true``, which empties the table and keeps it (no drop, grants and indexes stay).
* ``jdbc_replace_window`` validates, creates the table when absent, deletes rows dated on or after the
  cutoff (even when the batch has none), then appends the batch rows from the cutoff on.

The database sees the delete and the inserts as separate transactions; both steps are repeatable, so a
failed run is repaired by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalake.operators.loads import PARTITION_COLUMN, TARGET_COLUMNS, validated_batch

TARGET_SQL_COLUMNS = (
    ("id", "TEXT"),
    ("room_id", "TEXT"),
    ("noted_date", "DATE"),
    ("temp", "NUMERIC"),
    ("out_in", "TEXT"),
)


def create_table_sql(table: str) -> str:
    columns = ", ".join(f"{name} {kind}" for name, kind in TARGET_SQL_COLUMNS)
    return f"CREATE TABLE IF NOT EXISTS {table} ({columns})"


def delete_since_sql(table: str) -> str:
    return f"DELETE FROM {table} WHERE {PARTITION_COLUMN} >= ?"


def _execute(spark: SparkSession, url: str, properties: dict[str, str], sql: str, date_arg: dt.date | None = None) -> None:
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.prepareStatement(sql)
        try:
            if date_arg is not None:
                stmt.setDate(1, jvm.java.sql.Date.valueOf(date_arg.isoformat()))
            stmt.execute()
        finally:
            stmt.close()
    finally:
        conn.close()


def jdbc_ensure_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> None:
    _execute(spark, url, properties, create_table_sql(table))


def _writer_options(properties: dict[str, str], batch_size: int) -> dict[str, str]:
    return {**properties, "batchsize": str(batch_size)}


def jdbc_full_load(batch: DataFrame, url: str, table: str = "iot_temp_clean", properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Replace all rows of the database table with the conformed batch."""
    spark = batch.sparkSession
    props = dict(properties or {})
    rows = validated_batch(batch).select(*TARGET_COLUMNS)
    jdbc_ensure_table(spark, url, table, props)
    rows.write.jdbc(url, table, mode="overwrite", properties={**_writer_options(props, batch_size), "truncate": "true"})


def jdbc_replace_window(
    batch: DataFrame,
    url: str,
    cutoff: dt.date,
    table: str = "iot_temp_clean",
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Delete rows dated on or after ``cutoff``, then insert the batch's rows from ``cutoff`` on."""
    spark = batch.sparkSession
    props = dict(properties or {})
    rows = validated_batch(batch).where(F.col(PARTITION_COLUMN) >= F.lit(cutoff)).select(*TARGET_COLUMNS)
    jdbc_ensure_table(spark, url, table, props)
    _execute(spark, url, props, delete_since_sql(table), cutoff)
    rows.write.jdbc(url, table, mode="append", properties=_writer_options(props, batch_size))


def read_jdbc_table(spark: SparkSession, url: str, table: str = "iot_temp_clean", properties: dict[str, str] | None = None) -> DataFrame:
    df = spark.read.jdbc(url, table, properties=dict(properties or {}))
    return df.select(
        F.col("id").cast("string"),
        F.col("room_id").cast("string"),
        F.col("noted_date").cast("date"),
        F.col("temp").cast("decimal(38,18)"),
        F.col("out_in").cast("string"),
    )

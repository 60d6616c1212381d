"""Streaming jobs over raw readings.

Raw readings arrive as Parquet files in a folder. Every job keeps its progress and state in a checkpoint
folder, so after a stop it resumes without losing or double-counting a row:

Means are those of the batch reports.

* ``stream_daily_means`` keeps per-day sums in state (no watermark: a reading noted weeks late still
  updates its day) and publishes the updated days after each micro-batch;
* ``stream_indoor_readings`` appends typed indoor readings to a Parquet table (the file sink's log makes
  each micro-batch land exactly once);
* ``stream_room_hourly_means`` aggregates one-hour event-time windows per room, with a 31-day watermark
  bounding the state.

Published updates go to a change log, one folder per micro-batch written with overwrite, so a replayed
micro-batch replaces its own output; the current result is the latest row per key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermalake.functions.labels import normalize_label
from thermalake.functions.missing import null_if_missing
from thermalake.functions.parse import day_first_time, day_first_time_ok, decimal_text_ok, to_decimal, to_double
from thermalake.operators.aggregates import mean_temp
from thermalake.operators.readings import INDOOR
from thermalake.operators.validate import strict_column

RAW_SCHEMA = "id STRING, room_id STRING, noted_date STRING, temp STRING, out_in STRING"
LATE_ROWS = "31 days"


def read_raw_stream(spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def strict_typed(raw: DataFrame) -> DataFrame:
    """Typed readings whose parse fails the stream on an invalid temp or reading time.

    Each row is parsed once: unpacked from a struct, its values stand apart from filters and expressions that use them
    later. Otherwise Spark would put the whole parse in the place of every use.
    """
    temp = strict_column(to_double("temp"), decimal_text_ok("temp"), "temp", F.col("temp"))
    noted_at = strict_column(day_first_time("noted_date"), day_first_time_ok("noted_date"), "noted_date", F.col("noted_date"))
    parsed = F.struct(
        "id",
        "room_id",
        temp.alias("temp_value"),
        to_decimal("temp").alias("temp_exact"),
        noted_at.alias("noted_at"),
        normalize_label("out_in").alias("label"),
    )
    return raw.select(parsed.alias("reading")).select(F.inline(F.array("reading")))


def event_time(noted_at: Column) -> Column:
    """The zone-less reading time as an instant read in UTC, for watermarks and windows."""
    return F.make_timestamp(
        F.year(noted_at), F.month(noted_at), F.dayofmonth(noted_at), F.hour(noted_at), F.minute(noted_at),
        F.second(noted_at).cast("decimal(8,6)"), F.lit("UTC"),
    )


def _hour(noted_at: str) -> Column:
    """The start of a reading's hour, from its own fields, so that no session time zone is involved."""
    return F.make_timestamp_ntz(F.year(noted_at), F.month(noted_at), F.dayofmonth(noted_at), F.hour(noted_at), F.lit(0), F.lit(0))


def _publish_to(change_log: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{change_log}/batch={batch_id}")

    return publish


def latest(spark: SparkSession, change_log: str, keys: list[str], schema: str) -> DataFrame:
    """The current result from a change log: the row of the latest micro-batch per key."""
    try:
        log = spark.read.schema(f"{schema}, batch BIGINT").parquet(change_log)
    except AnalysisException:
        # No micro-batch has published anything yet.
        return spark.createDataFrame([], schema)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return log.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "batch")


DAILY_SCHEMA = "date STRING, temp DOUBLE, readings BIGINT"


def stream_daily_means(raw: DataFrame, change_log: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Per-day mean of present temps, every label; undated rows are not published."""
    typed = strict_typed(raw)
    daily = typed.groupBy(F.to_date("noted_at").alias("day")).agg(
        mean_temp().alias("temp"), F.count("temp_value").alias("readings")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.where(F.col("day").isNotNull()).select(
            F.date_format("day", "yyyy-MM-dd").alias("date"), "temp", "readings"
        )
        _publish_to(change_log)(out, batch_id)

    writer = daily.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _start(writer, trigger_once)


INDOOR_SCHEMA = "id STRING, room_id STRING, noted_at TIMESTAMP_NTZ, temp DOUBLE, out_in STRING"


def stream_indoor_readings(raw: DataFrame, table_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append every indoor reading, typed, with its label normalised to 'in'."""
    typed = strict_typed(raw)
    rows = typed.where(F.col("label") == INDOOR).select(
        "id", "room_id", "noted_at", F.col("temp_value").alias("temp"), F.col("label").alias("out_in")
    )
    writer = rows.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return _start(writer.outputMode("append"), trigger_once)


HOURLY_SCHEMA = "room_id STRING, window_start TIMESTAMP_NTZ, readings BIGINT, temp DOUBLE"


def stream_room_hourly_means(raw: DataFrame, change_log: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Tumbling one-hour windows per room; rows up to 31 days late still count."""
    typed = strict_typed(raw).select(
        null_if_missing("room_id").alias("room_id"), "noted_at", "temp_value", "temp_exact"
    ).where(F.col("room_id").isNotNull() & F.col("noted_at").isNotNull() & F.col("temp_value").isNotNull())
    timed = typed.withColumn("event_time", event_time(F.col("noted_at"))).withWatermark("event_time", LATE_ROWS)
    hourly = timed.groupBy("room_id", F.window("event_time", "1 hour")).agg(
        F.min(_hour("noted_at")).alias("window_start"),
        F.count("temp_value").alias("readings"),
        mean_temp().alias("temp"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("room_id", "window_start", "readings", "temp")
        _publish_to(change_log)(out, batch_id)

    writer = hourly.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _start(writer, trigger_once)


def _start(writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Jobs over a folder of tables: the raw readings table is read as a stream ---------------------------


def _run_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    from thermalake.session import checkpoint_dir, run_folder

    out = run_folder(spark, job)
    return out, f"{checkpoint_dir(spark)}/streams/{out.rsplit('/', 2)[-2]}/{out.rsplit('/', 1)[-1]}"


def _raw_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # The pattern lets the file source take a table that is one file as well as a folder of part files.
    return read_raw_stream(spark, f"{data_dir.rstrip('/')}/iot_temp_raw.parque[t]")


def stream_daily_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _run_folders(spark, "stream_daily_means")
    stream_daily_means(_raw_table_stream(spark, data_dir), f"{out}/changes", ckpt).awaitTermination()
    return latest(spark, f"{out}/changes", ["date"], DAILY_SCHEMA)


def stream_indoor_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _run_folders(spark, "stream_indoor_readings")
    stream_indoor_readings(_raw_table_stream(spark, data_dir), f"{out}/table", ckpt).awaitTermination()
    return spark.read.schema(INDOOR_SCHEMA).parquet(f"{out}/table")


def stream_room_hourly_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _run_folders(spark, "stream_room_hourly_means")
    stream_room_hourly_means(_raw_table_stream(spark, data_dir), f"{out}/changes", ckpt).awaitTermination()
    return latest(spark, f"{out}/changes", ["room_id", "window_start"], HOURLY_SCHEMA)

"""Streaming ingest of CSV reading files as they land in a folder.

The file source records every processed file in its checkpoint, so each file is taken exactly once, and
a file landing again under a new name (a ``_retry.csv`` upload) is a new file. Each file arrives whole
(``wholetext``) and is split into numbered lines in Spark; every micro-batch then runs the batch ingest
logic (header binding by name, quarantine of invalid values) and writes its readings and quarantine
rows into one folder per micro-batch, overwritten on replay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermalake.plans.ingest import ERRORS_DDL, READINGS_DDL, invalid_fields, typed_columns, valid_line
from thermalake.sources.csv_files import decoded_path
from thermalake.sources.csv_lines import bound_fields, header_width, reading_texts, split_fields


def read_landed_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """``file_name, line_no, line, header`` of every file landing under ``folder`` (names relative to it).

    ``header`` is the file's first line.
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(folder).select(decoded_path(F.col("_metadata.file_path")).alias("path"), "value")
    root = _local(folder).rstrip("/") + "/"
    path = F.regexp_replace("path", "^file:(//)?", "")
    relative = F.when(F.col("path_").startswith(root), F.expr(f"substring(path_, {len(root) + 1})")).otherwise(F.col("path_"))
    texts = files.withColumn("path_", path).select(
        relative.alias("file_name"), F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n").alias("lines")
    )
    lines = texts.select("file_name", F.posexplode("lines").alias("pos", "line"), F.col("lines")[0].alias("header"))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "header")


def _local(folder: str) -> str:
    """A folder name as the file source reports it, without a ``file:`` scheme."""
    for prefix in ("file://", "file:"):
        if folder.startswith(prefix):
            return folder[len(prefix):]
    return folder


def batch_scan() -> Callable[[DataFrame], DataFrame]:
    """A function that gives the lines of a micro-batch as ``READINGS_DDL`` with their ``invalid`` fields (null for none).

    It keeps its expressions from one micro-batch to the next: for small files, Python takes longer to build them
    than Spark to run them.
    """
    first, data = F.col("line_no") == 1, F.col("line_no") > 1
    fields, texts, typed = bound_fields().alias("fields"), reading_texts(), typed_columns()
    invalid = F.when(~valid_line(), invalid_fields()).alias("invalid")
    split: dict[int, list[Column]] = {}

    def scan(batch: DataFrame) -> DataFrame:
        width = header_width(batch.where(first))
        if width not in split:
            split[width] = [split_fields("header", width).alias("names"), split_fields("line", width).alias("values")]
        bound = batch.where(data).select("file_name", "line_no", *split[width]).select("file_name", "line_no", fields)
        return bound.select("file_name", "line_no", *texts).select(*typed, invalid)

    return scan


def stream_reading_files(lines: DataFrame, output: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Ingest ``lines`` as ``read_landed_files`` gives them."""
    scan = batch_scan()
    valid, error = F.col("invalid").isNull(), F.explode("invalid").alias("e")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        scanned = scan(batch).persist()
        try:
            scanned.where(valid).drop("invalid").write.mode("overwrite").parquet(f"{output}/readings/batch={batch_id}")
            errors = scanned.select("file_name", "line_no", error).select("file_name", "line_no", "e.field", "e.value")
            errors.write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")
        finally:
            scanned.unpersist()

    writer = lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    try:
        return spark.read.schema(f"{ddl}, batch BIGINT").parquet(path).drop("batch")
    except AnalysisException:
        # No micro-batch has written anything yet.
        return spark.createDataFrame([], ddl)


def ingested_readings(spark: SparkSession, output: str) -> DataFrame:
    return _table(spark, f"{output}/readings", READINGS_DDL)


def quarantined_fields(spark: SparkSession, output: str) -> DataFrame:
    return _table(spark, f"{output}/quarantine", ERRORS_DDL)

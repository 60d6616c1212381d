"""Apply the trailing-window reload each time a clean batch is delivered.

Every subfolder of the landing folder is one delivery of Parquet files. When files of a delivery arrive, the
reload reads the whole delivery, validates it, replaces the target's days from the cutoff on with its rows from
the cutoff on, and keeps older and undated rows. Files that arrive late, or a replayed micro-batch, reload the
same window from the delivery as it is by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermalake.plans.loads import incremental_load
from thermalake.sources.csv_files import decoded_path

CLEAN_BATCH_SCHEMA = "id STRING, room_id STRING, noted_date STRING, temp STRING, out_in STRING"


def read_clean_batches(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The arrivals under ``folder``: rows of the clean batches with their ``delivery`` folder and ``arrived`` time."""
    reader = spark.readStream.schema(CLEAN_BATCH_SCHEMA).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    delivery = F.regexp_replace(decoded_path(F.col("_metadata.file_path")), "/[^/]*$", "")
    return reader.parquet(folder).select("*", delivery.alias("delivery"), F.col("_metadata.file_modification_time").alias("arrived"))


def stream_window_reload(
    batches: DataFrame,
    table: str,
    checkpoint: str,
    as_of: dt.date | None = None,
    days_back: int = 3,
    trigger_once: bool = True,
) -> StreamingQuery:
    def reload(batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.groupBy("delivery").agg(F.max("arrived").alias("arrived")).orderBy("arrived", "delivery").collect()
        for arrival in arrivals:
            delivered = batch.sparkSession.read.schema(CLEAN_BATCH_SCHEMA).parquet(arrival.delivery)
            incremental_load(delivered, table, as_of, days_back)

    writer = batches.writeStream.foreachBatch(reload).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()

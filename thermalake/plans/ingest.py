"""Ingest of uploaded CSV reading files: typed readings plus a quarantine of invalid values.

A temp is valid when missing or a plain decimal number; a noted_date when missing or a valid day-first
``d-m-yyyy H:m`` time. Lines with an invalid value go to the quarantine (one row per invalid field) and
are left out of the readings. A rerun over files already ingested adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalake.functions.parse import day_first_time, day_first_time_ok, decimal_text_ok, to_double
from thermalake.session import materialize
from thermalake.sources.csv_lines import bind_by_header, reading_columns
from thermalake.sources.tables import read_table

READINGS_DDL = "file_name STRING, line_no INT, id STRING, room_id STRING, noted_at TIMESTAMP_NTZ, temp DOUBLE, out_in STRING"
ERRORS_DDL = "file_name STRING, line_no INT, field STRING, value STRING"


def scan_reading_lines(lines: DataFrame) -> DataFrame:
    """Text columns of every data line, bound by its file's header."""
    return reading_columns(bind_by_header(lines))


def invalid_fields() -> Column:
    """The ``field`` and ``value`` of a line's invalid temp and noted_date; an empty array for a valid line."""
    checks = F.array(
        F.when(~decimal_text_ok("temp"), F.struct(F.lit("temp").alias("field"), F.col("temp").alias("value"))),
        F.when(
            ~day_first_time_ok("noted_date"),
            F.struct(F.lit("noted_date").alias("field"), F.col("noted_date").alias("value")),
        ),
    )
    return F.array_compact(checks)


def line_errors(scanned: DataFrame) -> DataFrame:
    """``file_name, line_no, field, value``: one row per invalid temp or noted_date."""
    bad = scanned.select("file_name", "line_no", F.explode(invalid_fields()).alias("e"))
    return bad.select("file_name", "line_no", "e.field", "e.value")


def valid_line() -> Column:
    return decimal_text_ok("temp") & day_first_time_ok("noted_date")


def typed_columns() -> list[Column]:
    """The columns of the readings table, from those of a scanned line."""
    typed = {"noted_at": day_first_time("noted_date"), "temp": to_double("temp")}
    names = [column.split()[0] for column in READINGS_DDL.split(", ")]
    return [typed.get(name, F.col(name)).alias(name) for name in names]


def typed_lines(scanned: DataFrame) -> DataFrame:
    """Valid lines only, typed: ``noted_at`` TIMESTAMP_NTZ and ``temp`` DOUBLE."""
    return scanned.where(valid_line()).select(*typed_columns())


def ensure_ingest_tables(spark: SparkSession, readings_table: str, errors_table: str) -> None:
    for table, columns in ((readings_table, READINGS_DDL), (errors_table, ERRORS_DDL)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, run STRING) USING parquet PARTITIONED BY (run)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {readings_table}_files (file_name STRING, run STRING) USING parquet")


def ingest_files(lines: DataFrame, readings_table: str, errors_table: str) -> None:
    """Append valid lines and quarantined fields of files not ingested before.

    Both tables are partitioned by ``run``. A file counts as ingested once it stands in
    ``<readings_table>_files``, which is written last; what a run left without getting there is dropped by
    the next one, which ingests its files anew.
    """
    spark = lines.sparkSession
    ensure_ingest_tables(spark, readings_table, errors_table)
    # Frozen before the writes below: read lazily, it would change between them.
    done = materialize(spark.table(f"{readings_table}_files"), "ingested-files")
    for table in (readings_table, errors_table):
        for left in spark.table(table).select("run").distinct().join(done.select("run").distinct(), "run", "left_anti").collect():
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (run='{left.run}')")
    run = F.lit(uuid.uuid4().hex)
    new = lines.join(done.select("file_name").distinct(), "file_name", "left_anti")
    scanned = scan_reading_lines(new)
    line_errors(scanned).withColumn("run", run).write.insertInto(errors_table)
    typed_lines(scanned).withColumn("run", run).write.insertInto(readings_table)
    new.select("file_name").distinct().withColumn("run", run).write.insertInto(f"{readings_table}_files")


def csv_scan_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of the uploaded files as reading text columns, bound by each file's header."""
    return scan_reading_lines(read_table(spark, data_dir, "reading_files"))


def reading_file_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_errors(scan_reading_lines(read_table(spark, data_dir, "reading_files")))


def ingest_reading_files_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows an ingest writes to the readings table, without writing them."""
    return typed_lines(scan_reading_lines(read_table(spark, data_dir, "reading_files")))


# Reference SQL (DuckDB) over ``reading_files``: each line split into fields by a quote-aware pattern,
# fields unquoted, and bound through the file's header list; missing tokens become null.
def _field(name: str) -> str:
    from thermalake.functions.missing import MISSING_TOKENS

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    raw = f"fields[list_position(names, '{name}')]"
    return f"CASE WHEN {raw} IN ({tokens}) THEN NULL ELSE {raw} END"


_SPLIT = (
    "list_transform(regexp_extract_all(line || ',', '(\"(?:[^\"]|\"\")*\"|[^,\"]*),', 1), "
    "lambda f: CASE WHEN starts_with(f, '\"') THEN replace(f[2:-2], '\"\"', '\"') ELSE f END)"
)

SCANNED_LINES_CTE = f"""
WITH split AS (
  SELECT file_name, line_no, {_SPLIT} AS fields FROM reading_files
), heads AS (
  SELECT file_name, fields AS names FROM split WHERE line_no = 1
), scanned AS (
  SELECT s.file_name, s.line_no,
         {_field('id')} AS id, {_field('room_id/id')} AS room_id, {_field('noted_date')} AS noted_date,
         {_field('temp')} AS temp, {_field('out/in')} AS out_in
  FROM split s JOIN heads h USING (file_name) WHERE s.line_no > 1
), checked AS (
  SELECT *,
         temp IS NULL OR regexp_full_match(temp, '[+-]?[0-9]+(\\.[0-9]+)?') AS temp_ok,
         noted_date IS NULL OR (regexp_full_match(noted_date, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}')
                                AND try_strptime(noted_date, '%d-%m-%Y %H:%M') IS NOT NULL) AS date_ok
  FROM scanned
)
"""

CSV_SCAN_READINGS_SQL = SCANNED_LINES_CTE + """
SELECT file_name, line_no, id, room_id, noted_date, temp, out_in FROM scanned
"""

READING_FILE_ERRORS_SQL = SCANNED_LINES_CTE + """
SELECT file_name, line_no, 'temp' AS field, temp AS value FROM checked WHERE NOT temp_ok
UNION ALL
SELECT file_name, line_no, 'noted_date', noted_date FROM checked WHERE NOT date_ok
"""

INGEST_READING_FILES_SQL = SCANNED_LINES_CTE + """
SELECT file_name, line_no, id, room_id, try_strptime(noted_date, '%d-%m-%Y %H:%M') AS noted_at,
       CAST(temp AS DOUBLE) AS temp, out_in
FROM checked WHERE temp_ok AND date_ok
"""

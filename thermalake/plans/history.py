"""The history of delivered readings, which a reload of the trailing window overwrites in the target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermalake.functions.missing import MISSING_TOKENS
from thermalake.operators.history import missed_by_reloads, version_history
from thermalake.operators.loads import conform_batch
from thermalake.operators.validate import require_valid_batch
from thermalake.sources.tables import read_table


def delivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered rows, validated and conformed to the target's types, with ``delivered_on``."""
    rows = read_table(spark, data_dir, "iot_clean_deliveries")
    require_valid_batch(rows)
    return conform_batch(rows, "delivered_on")


def reading_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every delivered reading, with the deliveries between which it held."""
    return version_history(delivered_readings(spark, data_dir))


def reload_missed_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered readings that came or changed too late for the reloads of the trailing window."""
    return missed_by_reloads(delivered_readings(spark, data_dir))


_T = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

# The deliveries with the target's types (DuckDB).
DELIVERED_CTE = f"""
WITH delivered AS (
  SELECT DISTINCT delivered_on, id,
         CASE WHEN room_id IN ({_T}) THEN NULL ELSE room_id END AS room_id,
         CASE WHEN noted_date IN ({_T}) THEN NULL ELSE CAST(noted_date AS DATE) END AS noted_date,
         CASE WHEN temp IN ({_T}) THEN NULL ELSE CAST(temp AS DECIMAL(38,18)) END AS temp,
         CASE WHEN out_in IN ({_T}) THEN NULL ELSE out_in END AS out_in
  FROM iot_clean_deliveries
)
"""

READING_VERSION_HISTORY_SQL = DELIVERED_CTE + """
, compared AS (
  SELECT *, row(room_id, noted_date, temp, out_in) IS DISTINCT FROM lag(row(room_id, noted_date, temp, out_in)) OVER w
            OR lag(id) OVER w IS NULL AS starts
  FROM delivered WINDOW w AS (PARTITION BY id ORDER BY delivered_on)
)
SELECT id, room_id, noted_date, temp, out_in, delivered_on AS valid_from,
       lead(delivered_on) OVER (PARTITION BY id ORDER BY delivered_on) AS valid_to
FROM compared WHERE starts
"""

# A row is in the target if its delivery is the last one whose window reaches back to it.
RELOAD_MISSED_READINGS_SQL = DELIVERED_CTE + """
, loaded AS (
  SELECT * FROM delivered d
  WHERE delivered_on = (SELECT max(o.delivered_on) FROM (SELECT DISTINCT delivered_on FROM delivered) o WHERE o.delivered_on - 3 <= d.noted_date)
), latest AS (SELECT * FROM delivered QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_on DESC) = 1)
SELECT id, delivered_on AS last_delivered, noted_date, temp, CASE WHEN id IN (SELECT id FROM loaded) THEN 'outdated' ELSE 'missing' END AS status
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM loaded o WHERE o.id = l.id AND row(o.room_id, o.noted_date, o.temp, o.out_in) IS NOT DISTINCT FROM row(l.room_id, l.noted_date, l.temp, l.out_in))
"""

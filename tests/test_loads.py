import datetime as dt
import decimal
import uuid

import pytest

from thermalake.operators.loads import TARGET_COLUMNS, ensure_table, full_refresh, read_target
from thermalake.operators.validate import InvalidValuesError
from thermalake.plans import loads as L

BATCH = "id string, room_id string, noted_date string, temp string, out_in string"


def batch(spark, rows):
    return spark.createDataFrame(rows, BATCH)


def fresh_table(spark, rows=()):
    table = f"t_{uuid.uuid4().hex[:10]}"
    ensure_table(spark, table)
    if rows:
        rows = [(i, r, d, decimal.Decimal(t), o) for i, r, d, t, o in rows]
        seed = spark.createDataFrame(rows, "id string, room_id string, noted_date date, temp decimal(38,18), out_in string")
        full_refresh(seed.select(*TARGET_COLUMNS), table)
    return table


def rows_of(df):
    return sorted((r["id"], r["noted_date"], str(r["temp"])) for r in df.collect())


def test_full_load_replaces_and_keeps_digits(spark):
    table = fresh_table(spark, [("old", "r", dt.date(2024, 1, 1), 1, "in")])
    rows = [("007", "r", "2024-12-01", "27.250000000000004", "in")] * 2
    first = rows_of(L.full_load(batch(spark, rows), table))
    assert first == [("007", dt.date(2024, 12, 1), "27.250000000000004000")] * 2
    assert rows_of(L.full_load(batch(spark, rows), table)) == first


def test_full_load_of_empty_batch_empties_table(spark):
    table = fresh_table(spark, [("old", "r", dt.date(2024, 1, 1), 1, "in")])
    assert L.full_load(batch(spark, []), table).count() == 0


def test_failed_validation_leaves_target_unchanged(spark):
    table = fresh_table(spark, [("old", "r", dt.date(2024, 1, 1), 1, "in")])
    with pytest.raises(InvalidValuesError):
        L.full_load(batch(spark, [("a", "r", "2024-02-30", "1", "in")]), table)
    with pytest.raises(InvalidValuesError):
        L.full_load(batch(spark, [("a", "r", "2024-02-03", "1,5", "in")]), table)
    with pytest.raises(InvalidValuesError):
        L.full_load(batch(spark, [("a", "r", "2024-02-03", "1" * 22, "in")]), table)
    with pytest.raises(InvalidValuesError):
        L.full_load(batch(spark, [("a", "r", "2024-02-03", "1", "in")]).drop("temp"), table)
    assert rows_of(read_target(spark, table)) == [("old", dt.date(2024, 1, 1), "1.000000000000000000")]


def test_window_reload(spark):
    as_of, cutoff = dt.date(2024, 12, 31), dt.date(2024, 12, 28)
    target = [
        ("keep", "r", dt.date(2024, 12, 27), 1, "in"),
        ("undated", "r", None, 2, "in"),
        ("stale", "r", dt.date(2024, 12, 28), 3, "in"),
        ("gone", "r", dt.date(2024, 12, 30), 4, "in"),
        ("future", "r", dt.date(2025, 1, 3), 5, "in"),
    ]
    table = fresh_table(spark, target)
    new = batch(spark, [("old", "r", "2024-12-27", "9", "in"), ("new", "r", "2024-12-28", "10", "in"), ("late", "r", "2025-01-02", "11", "in"), ("nodate", "r", None, "12", "in")])
    first = rows_of(L.incremental_load(new, table, as_of, 3))
    assert {r[0] for r in first} == {"keep", "undated", "new", "late"}
    assert rows_of(L.incremental_load(new, table, as_of, 3)) == first
    preview = {r["noted_date"]: (r["removed"], r["inserted"]) for r in L.incremental_load_preview(spark, new, table, as_of, 3).collect()}
    assert preview == {cutoff: (1, 1), dt.date(2025, 1, 2): (1, 1)}


def test_empty_window_batch_still_clears_window(spark):
    table = fresh_table(spark, [("keep", "r", dt.date(2024, 1, 1), 1, "in"), ("x", "r", dt.date(2024, 12, 29), 1, "in")])
    out = L.incremental_load(batch(spark, []), table, dt.date(2024, 12, 31), 3)
    assert [r[0] for r in rows_of(out)] == ["keep"]


def test_append_twice_keeps_both_copies(spark):
    table = fresh_table(spark)
    one = batch(spark, [("a", "r", "2024-12-01", "1.5", "in")])
    L.append_batch(one, table)
    assert len(rows_of(L.append_batch(one, table))) == 2


def test_delete_since_keeps_older_and_undated(spark):
    table = fresh_table(spark, [("old", "r", dt.date(2024, 12, 1), 1, "in"), ("nul", "r", None, 1, "in"), ("new", "r", dt.date(2024, 12, 28), 1, "in")])
    out = L.delete_since_cutoff(spark, table, dt.date(2024, 12, 31), 3)
    assert sorted(r[0] for r in rows_of(out)) == ["nul", "old"]


def test_overwrite_mode_is_restored(spark):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    table = fresh_table(spark)
    L.incremental_load(batch(spark, [("a", "r", "2024-12-30", "1", "in")]), table, dt.date(2024, 12, 31), 3)
    assert spark.conf.get(key) == before


def test_load_from_written_clean_csv(spark, scratch_dir):
    import os

    from thermalake.operators.loads import truncate_table
    from thermalake.operators.readings import typed_readings
    from thermalake.plans.readings import run_clean_readings

    raw = spark.createDataFrame(
        [(f"0{i}", "Room 1", f"{i}-7-2024 9:5", str(20 + i), "In") for i in range(1, 22)],
        "id string, room_id string, noted_date string, temp string, out_in string",
    )
    run_clean_readings(raw, scratch_dir)
    table = fresh_table(spark)
    out = L.full_load_csv(spark, os.path.join(scratch_dir, "clean.csv"), table).collect()
    assert sorted(r["id"] for r in out) == sorted(f"0{i}" for i in range(2, 21))
    assert {str(r["temp"]) for r in out} >= {"22.000000000000000000"}
    truncate_table(spark, table)
    assert spark.table(table).count() == 0
    assert typed_readings(raw).count() == 21


def test_clean_csv_binds_columns_by_their_names(spark, scratch_dir):
    import os

    from thermalake.operators.sinks import write_csv

    rows = spark.createDataFrame([("in", "2024-07-01", " a,b ", "007", "20.5")], "o string, d string, r string, i string, t string")
    path, table = os.path.join(scratch_dir, "clean.csv"), fresh_table(spark)
    header = ["out/in", "noted_date", "room_id/id", "id", "temp"]
    write_csv(rows, path, rows.columns, header, line_sep="\n")
    loaded = L.full_load_csv(spark, path, table).first()
    assert (loaded["id"], loaded["room_id"], str(loaded["noted_date"]), loaded["out_in"]) == ("007", " a,b ", "2024-07-01", "in")
    write_csv(rows, path, rows.columns[:4], header[:4], line_sep="\n")
    with pytest.raises(InvalidValuesError):
        L.full_load_csv(spark, path, table)
    assert spark.table(table).count() == 1

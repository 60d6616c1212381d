import pytest
from pyspark.sql import functions as F

from thermalake.operators.aggregates import daily_mean, rolling_daily_mean
from thermalake.operators.clip import sigma_clip_conditions, within_passes
from thermalake.operators.readings import typed_readings
from thermalake.operators.reports import daily_extremes
from thermalake.operators.validate import InvalidValuesError, require_valid_readings
from thermalake.plans.readings import clean_readings, run_readings_job

RAW = "id string, room_id string, noted_date string, temp string, out_in string"


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_bad_outdoor_value_fails_validation(spark):
    df = raw(spark, [("a", "r", "01-07-2024 10:00", "20", "In"), ("b", "r", "01-07-2024 10:00", "abc", "Out")])
    with pytest.raises(InvalidValuesError):
        require_valid_readings(df)


def test_impossible_date_fails_validation(spark):
    df = raw(spark, [("a", "r", "31-02-2020 07:15", "20", "In")])
    with pytest.raises(InvalidValuesError):
        require_valid_readings(df)


def test_missing_values_pass_validation(spark):
    require_valid_readings(raw(spark, [("a", None, "NA", "", None), ("b", "r", None, "NaN", "in")]))


def test_daily_extremes_ties_nulls_and_order(spark):
    rows = [(f"i{d}", "r", f"{d}-07-2024 10:00", "20", "In") for d in range(1, 7)]
    rows += [("x", "r", "7-7-2024 1:1", "NA", "In"), ("y", "r", None, "99", "In"), ("z", "r", "8-7-2024 1:1", "-5", "Out")]
    rep = daily_extremes(typed_readings(raw(spark, rows))).collect()
    hot = [(r["date"], r["temp"]) for r in sorted(rep, key=lambda r: r["rank"]) if r["report"] == "hottest"]
    cold = [r["date"] for r in sorted(rep, key=lambda r: r["rank"]) if r["report"] == "coldest"]
    assert [d for d, _ in hot] == ["2024-07-01", "2024-07-02", "2024-07-03", "2024-07-04", "2024-07-05"]
    assert cold == ["2024-07-08", "2024-07-01", "2024-07-02", "2024-07-03", "2024-07-04"]
    assert float(hot[0][1]) == 20.0


def test_daily_mean_exact_and_undated_rows_left_out(spark):
    rows = [("a", "r", "1-7-2024 0:0", "0.1", "in"), ("b", "r", "1-7-2024 0:1", "0.2", "out"), ("c", "r", "NA", "5", "in")]
    out = daily_mean(typed_readings(raw(spark, rows))).collect()
    assert len(out) == 1 and out[0]["readings"] == 2
    assert str(out[0]["temp"]).startswith("0.15")


def test_clean_readings_trims_by_indoor_percentiles(spark):
    rows = [(f"i{v}", "r", "1-7-2024 0:0", str(v), " IN\t") for v in range(1, 22)]
    rows += [("o", "r", "1-7-2024 0:0", "1000", "Out"), ("n", "r", "1-7-2024 0:0", "NA", "in"), ("s", "r", "1-7-2024 0:0", "7", "inside")]
    out = clean_readings(typed_readings(raw(spark, rows)))
    temps = sorted(r["temp"] for r in out.collect())
    assert temps == [float(v) for v in range(2, 21)]
    assert {r["out_in"] for r in out.collect()} == {"in"}


def test_clean_readings_without_indoor_rows(spark):
    out = clean_readings(typed_readings(raw(spark, [("o", "r", "1-7-2024 0:0", "3", "out")])))
    assert out.count() == 0


def test_rolling_mean_counts_calendar_days(spark):
    rows = [("a", "r", "1-7-2024 0:0", "10", "in"), ("b", "r", "7-7-2024 0:0", "20", "in"), ("c", "r", "8-7-2024 0:0", "30", "in")]
    got = {r["date"]: (r["readings_7d"], float(r["temp_7d"])) for r in rolling_daily_mean(typed_readings(raw(spark, rows))).collect()}
    assert got == {"2024-07-01": (1, 10.0), "2024-07-07": (2, 15.0), "2024-07-08": (2, 25.0)}


def test_sigma_clip_converges_and_keeps_ties(spark):
    values = [20.0] * 30 + [21.0] * 30 + [500.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    passes = sigma_clip_conditions(df, "v")
    kept = df.where(within_passes(F.col("v"), passes)).collect()
    assert len(kept) == 60 and all(r["v"] < 100 for r in kept)


def test_readings_job_writes_nothing_when_invalid(spark, scratch_dir):
    import os

    df = raw(spark, [("a", "r", "1-7-2024 0:0", "12d", "out")])
    with pytest.raises(InvalidValuesError):
        run_readings_job(df, scratch_dir)
    assert os.listdir(scratch_dir) == []


def test_readings_job_reports_rows_and_writes_three_files(spark, scratch_dir):
    import os

    rows = [(f"i{d}", "Room 1", f"{d}-7-2024 10:00", str(20 + d), "In") for d in range(1, 4)]
    rows += [("q", "Room, with\nbreak", "1-7-2024 11:00", "21", "in")]
    out = {r["output"]: r["rows"] for r in run_readings_job(raw(spark, rows), scratch_dir).collect()}
    assert out == {"hottest_5": 3, "coldest_5": 3, "clean": 3}
    assert sorted(os.listdir(scratch_dir)) == ["clean.csv", "coldest_5.csv", "hottest_5.csv"]
    hot = "".join(open(os.path.join(scratch_dir, "hottest_5.csv", f)).read() for f in sorted(os.listdir(os.path.join(scratch_dir, "hottest_5.csv"))) if f.startswith("part-"))
    assert hot == "date,temp\n2024-07-03,23.0\n2024-07-02,22.0\n2024-07-01,21.0\n"


def test_clean_job_validates_outdoor_rows_before_writing(spark, scratch_dir):
    import os

    from thermalake.plans.readings import run_clean_readings

    df = raw(spark, [("a", "r", "1-7-2024 0:0", "20", "in"), ("b", "r", "1-7-2024 0:1", "0x1F", "Out")])
    with pytest.raises(InvalidValuesError):
        run_clean_readings(df, scratch_dir)
    assert os.listdir(scratch_dir) == []


def test_means_of_very_large_temps(spark):
    """Values of 22 digits, which no DECIMAL(38,18) holds, count in the mean as they count in the readings."""
    rows = [("a", "R", "1-7-2024 0:0", "1" + "0" * 21, "in"), ("b", "R", "1-7-2024 0:0", "0", "in"), ("c", "R", "2-7-2024 0:0", "7.5", "in")]
    typed = typed_readings(spark.createDataFrame(rows, RAW))
    got = {r["date"]: (r["temp"], r["readings"]) for r in daily_mean(typed).collect()}
    assert got == {"2024-07-01": (5e20, 2), "2024-07-02": (7.5, 1)}
    rolled = {r["date"]: r["temp_7d"] for r in rolling_daily_mean(typed).collect()}
    assert rolled == {"2024-07-01": 5e20, "2024-07-02": pytest.approx(1e21 / 3)}

import datetime as dt
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
import pytest
from pyspark.sql import functions as F

from thermalake.operators.quantiles import approx_percentiles, exact_percentiles
from thermalake.operators.running_quantiles import add_value_counts, percentiles_to_date


# Every case runs both ways: the in-buffer percentile and the range-bucket plan for very many distinct values.
PATHS = pytest.mark.parametrize("limit", [1, 3, 100_000])


def brute(values, q):
    return float(np.percentile(np.array(values, dtype=float), q * 100, method="linear"))


@PATHS
@pytest.mark.parametrize(
    "values, lo, hi",
    [
        (list(range(1, 22)), 2.0, 20.0),
        (list(range(1, 21)), 1.95, 19.05),
        ([7.5] * 9, 7.5, 7.5),
        ([27.250000000000004] * 5, 27.250000000000004, 27.250000000000004),
        ([1, 2], 1.05, 1.95),
        ([1, 2, 3, 10], 1.15, 8.95),
    ],
)
def test_known_percentiles(spark, values, lo, hi, limit):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    row = exact_percentiles(df, "v", [0.05, 0.95], ["lo", "hi"], range_values=limit).first()
    assert row["n"] == len(values)
    assert row["lo"] == pytest.approx(lo, abs=1e-12)
    assert row["hi"] == pytest.approx(hi, abs=1e-12)


@PATHS
def test_equal_neighbours_give_the_exact_value(spark, limit):
    values = [1.1] * 50 + [2.2] * 50
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = exact_percentiles(df, "v", [0.05, 0.95, 0.5], ["a", "b", "c"], range_values=limit).first()
    assert row["a"] == 1.1 and row["b"] == 2.2


@PATHS
def test_empty_input(spark, limit):
    df = spark.createDataFrame([(None,)], "v double")
    row = exact_percentiles(df, "v", [0.05, 0.95], ["lo", "hi"], range_values=limit).collect()
    assert len(row) == 1 and row[0]["n"] == 0 and row[0]["lo"] is None and row[0]["hi"] is None


@PATHS
def test_grouped_matches_brute_force_with_a_hot_group(spark, limit):
    rnd = random.Random(7)
    rows = []
    for g, size in (("hot", 3000), ("a", 40), ("b", 1), ("c", 2)):
        for _ in range(size):
            rows.append((g, round(rnd.gauss(20, 5), rnd.choice([0, 1, 2]))))
    rows += [("a", None), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, "v", [0.05, 0.5, 0.95], ["p05", "p50", "p95"], by=["g"], range_values=limit).collect()}
    for g in ("hot", "a", "b", "c", None):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g]["n"] == len(vals)
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert got[g][name] == pytest.approx(brute(vals, q), rel=1e-12, abs=1e-12)


def test_result_does_not_depend_on_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 500) / 4,) for _ in range(2000)]
    df = spark.createDataFrame(rows, "v double")
    a = exact_percentiles(df.repartition(1), "v", [0.05, 0.95], ["lo", "hi"]).first()
    b = exact_percentiles(df.repartition(13), "v", [0.05, 0.95], ["lo", "hi"], range_values=2).first()
    assert (a["lo"], a["hi"]) == (b["lo"], b["hi"])


def test_approx_within_rank_error(spark):
    rnd = random.Random(11)
    vals = [rnd.random() * 100 for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    row = approx_percentiles(df, "v", [0.05, 0.95], ["lo", "hi"]).first()
    assert brute(vals, 0.04) <= row["lo"] <= brute(vals, 0.06)
    assert brute(vals, 0.94) <= row["hi"] <= brute(vals, 0.96)
    assert row["n"] == 5000


def test_range_plan_has_no_python_and_no_single_buffer_percentile(spark):
    df = spark.range(100).select((F.col("id") % 7).cast("double").alias("v"))
    plan = exact_percentiles(df, "v", [0.05], ["p"], range_values=2)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "percentile(" not in plan.replace("percentile_approx", "")


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60),
    st.sampled_from([0.0, 0.05, 0.5, 0.95, 1.0]),
    st.sampled_from([1, 1_000_000]),
)
def test_percentiles_match_numpy(spark, ints, q, limit):
    values = [i / 4 for i in ints]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = exact_percentiles(df, "v", [q], ["p"], range_values=limit).first()
    assert row["p"] == pytest.approx(brute(values, q), rel=1e-12, abs=1e-12)


def test_room_trim_with_shuffle_join_and_a_hot_room(spark):
    from thermalake.operators.readings import clean_columns, indoor, room_of, typed_readings

    rnd = random.Random(5)
    rows = [(f"h{i}", "Hot", "1-7-2024 0:0", str(rnd.randint(0, 400) / 4), "in") for i in range(3000)]
    rows += [(f"c{i}", f"R{i % 7}", "1-7-2024 0:0", str(rnd.randint(0, 40)), "In") for i in range(300)]
    raw = spark.createDataFrame(rows, "id string, room_id string, noted_date string, temp string, out_in string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        inside = indoor(typed_readings(raw)).withColumn("room_key", room_of())
        bounds = exact_percentiles(inside, "temp_value", [0.05, 0.95], ["lo", "hi"], by=["room_key"])
        kept = clean_columns(inside.join(bounds, "room_key").where(F.col("temp_value").between(F.col("lo"), F.col("hi"))))
        got = sorted(r["id"] for r in kept.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    expected = []
    for room in {r[1] for r in rows}:
        vals = [float(r[3]) for r in rows if r[1] == room]
        lo, hi = brute(vals, 0.05), brute(vals, 0.95)
        expected += [r[0] for r in rows if r[1] == room and lo <= float(r[3]) <= hi]
    assert got == sorted(expected)


def test_empty_value_ranges_are_refused(spark):
    with pytest.raises(ValueError, match="range_values"):
        exact_percentiles(spark.createDataFrame([(1.0,)], "v double"), "v", [0.5], ["p"], range_values=0)


def test_percentiles_to_date_from_stored_counts(spark):
    rnd, state = random.Random(11), f"counts_{random.randrange(10**9)}"
    day = lambda n: dt.date(2024, 7, n)
    table = lambda rows: spark.createDataFrame(rows, "day date, value double")

    def check(rows, **options):
        got = {r.day: (r.n, r.lo, r.hi) for r in percentiles_to_date(spark, state, [0.05, 0.95], ["lo", "hi"], ranges=7, **options).collect()}
        seen = lambda d: [v for at, v in rows if at <= d]
        days = {d for d, _ in rows if d >= options.get("since", d)}
        assert got == {d: (len(seen(d)), pytest.approx(brute(seen(d), 0.05)), pytest.approx(brute(seen(d), 0.95))) for d in days}

    first = [(day(n), rnd.randint(-40, 400) / 8) for n in (1, 2, 5, 9) for _ in range(rnd.randint(1, 90))]
    add_value_counts(table([*first, (None, 3.0), (day(20), None)]), state, "first")
    check(first)
    late = [(day(2), 99.0), (day(3), -99.0), (day(12), 5.0)]
    for _ in range(2):  # a repeated batch counts once
        add_value_counts(table(late), state, "late")
    check(first + late)
    check(first + late, since=day(3))

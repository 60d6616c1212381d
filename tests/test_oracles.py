import pytest

from thermalake.plans import analytics as A
from thermalake.plans import documents as D
from thermalake.plans import history as H
from thermalake.plans import ingest as I
from thermalake.plans import readings as R
from thermalake.plans import readings_sql as S
from thermalake.streaming import readings as SR
from tests.oracle import connect, difference

CASES = [
    ("daily_extremes", R.daily_extremes_job, S.DAILY_EXTREMES_SQL),
    ("clean_readings", R.clean_readings_job, S.CLEAN_READINGS_SQL),
    ("daily_mean", A.daily_mean_job, S.DAILY_MEAN_SQL),
    ("exact_quantiles", A.exact_quantiles_job, S.EXACT_QUANTILES_SQL),
    ("percentiles_to_date", A.percentiles_to_date_job, S.PERCENTILES_TO_DATE_SQL),
    ("percentile_trim_all", A.percentile_trim_all_job, S.PERCENTILE_TRIM_ALL_SQL),
    ("label_variants", A.label_variants_job, S.LABEL_VARIANTS_SQL),
    ("indoor_readings", A.indoor_readings_job, S.INDOOR_READINGS_SQL),
    ("strict_temp_values", A.strict_temp_values_job, S.STRICT_TEMP_VALUES_SQL),
    ("parse_noted_dates", A.parse_noted_dates_job, S.PARSE_NOTED_DATES_SQL),
    ("room_daily_mean", A.room_daily_mean_job, S.ROOM_DAILY_MEAN_SQL),
    ("room_daily_extremes", A.room_daily_extremes_job, S.ROOM_DAILY_EXTREMES_SQL),
    ("room_quantiles", A.room_quantiles_job, S.ROOM_QUANTILES_SQL),
    ("room_percentile_trim", A.room_percentile_trim_job, S.ROOM_PERCENTILE_TRIM_SQL),
    ("hourly_profile", A.hourly_profile_job, S.HOURLY_PROFILE_SQL),
    ("monthly_summary", A.monthly_summary_job, S.MONTHLY_SUMMARY_SQL),
    ("indoor_outdoor_daily_gap", A.indoor_outdoor_daily_gap_job, S.INDOOR_OUTDOOR_DAILY_GAP_SQL),
    ("rolling_daily_mean", A.rolling_daily_mean_job, S.ROLLING_DAILY_MEAN_SQL),
    ("readings_quality_report", A.readings_quality_report_job, S.READINGS_QUALITY_REPORT_SQL),
    ("duplicate_readings", A.duplicate_readings_job, S.DUPLICATE_READINGS_SQL),
    ("readings_daily_run", R.readings_daily_run_job, S.READINGS_DAILY_RUN_SQL),
    ("pet_records", D.pet_records_job, D.PET_RECORDS_SQL),
    ("explode_fav_foods", D.explode_fav_foods_job, D.EXPLODE_FAV_FOODS_SQL),
    ("flatten_pet_documents", D.flatten_pet_documents_job, D.FLATTEN_PET_DOCUMENTS_SQL),
    ("species_top_foods", D.species_top_foods_job, D.SPECIES_TOP_FOODS_SQL),
    ("room_outages", A.room_outages_job, S.ROOM_OUTAGES_SQL),
    ("fill_missing_temps", A.fill_missing_temps_job, S.FILL_MISSING_TEMPS_SQL),
    ("reload_missed_readings", H.reload_missed_readings_job, H.RELOAD_MISSED_READINGS_SQL),
    ("reading_version_history", H.reading_version_history_job, H.READING_VERSION_HISTORY_SQL),
    ("csv_scan_readings", I.csv_scan_readings_job, I.CSV_SCAN_READINGS_SQL),
    ("reading_file_errors", I.reading_file_errors_job, I.READING_FILE_ERRORS_SQL),
    ("ingest_reading_files", I.ingest_reading_files_lines, I.INGEST_READING_FILES_SQL),
    ("stream_daily_means", SR.stream_daily_means_job, S.DAILY_MEAN_SQL),
    ("stream_indoor_readings", SR.stream_indoor_readings_job, S.STREAM_INDOOR_READINGS_SQL),
    ("stream_room_hourly_means", SR.stream_room_hourly_means_job, S.STREAM_ROOM_HOURLY_MEANS_SQL),
]


@pytest.fixture(scope="module")
def duck(small_dir):
    return connect(small_dir)


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, duck, name, job, sql):
    assert difference(job(spark, small_dir), duck, sql) is None


def test_approx_distinct_within_five_percent(spark, small_dir, duck):
    exact = dict(duck.sql(S.APPROX_DISTINCT_IDS_PER_DAY_SQL).fetchall())
    got = {r["date"]: r["distinct_ids"] for r in A.approx_distinct_ids_per_day_job(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_within_rank_bounds(spark, small_dir, duck):
    lo4, lo6, hi4, hi6, n = duck.sql(
        S.TYPED_READINGS_SQL
        + "SELECT quantile_cont(temp_value, 0.04), quantile_cont(temp_value, 0.06), quantile_cont(temp_value, 0.94),"
        " quantile_cont(temp_value, 0.96), count(temp_value) FROM typed WHERE label = 'in' AND temp_value IS NOT NULL"
    ).fetchall()[0]
    row = A.approx_quantiles_job(spark, small_dir).first()
    assert row["n"] == n and lo4 - 1e-9 <= row["p05"] <= lo6 + 1e-9 and hi4 - 1e-9 <= row["p95"] <= hi6 + 1e-9


def test_sigma_clip_law(spark, small_dir):
    rows = [r["temp"] for r in A.sigma_clip_indoor_job(spark, small_dir).collect()]
    m = sum(rows) / len(rows)
    s = (sum((x - m) ** 2 for x in rows) / len(rows)) ** 0.5
    assert all(abs(x - m) <= 3 * s + 1e-9 for x in rows)

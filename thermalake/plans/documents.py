"""Document flattening jobs: JSON pet documents and XML nutrition documents to CSV tables.

Both flatteners expand each document where it is read (no shuffle). The XML flatten finds its column set with
one distributed distinct over the parsed records, which are written once so that the parser runs once.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermalake.functions.csvtext import csv_header, csv_line_of
from thermalake.operators.flatten import PET_CSV_COLUMNS, explode_fav_foods, flatten_pets, pet_records, species_top_foods
from thermalake.operators.foods import column_names, daily_value_percents, energy_attributes, food_cells, repeated_tags, wide_rows, wide_values, with_cells
from thermalake.operators.sinks import csv_lines, write_csv, write_csv_lines
from thermalake.session import materialize, output_folder
from thermalake.sources.json_documents import parse_pet_documents
from thermalake.sources.tables import read_table, spread_over_cores
from thermalake.sources.xml_documents import food_records
from thermalake.sources.xml_export import export_records

PETS_CSV = "pets_flat.csv"
NUTRITION_CSV = "nutrition_flat.csv"


# JSON -------------------------------------------------------------------------------------------


def write_flat_pets(parsed: DataFrame, path: str) -> int:
    """Write the flat pet CSV (sorted header, CRLF line ends) and return its number of rows."""
    return write_csv(flatten_pets(parsed), path, PET_CSV_COLUMNS)


def pet_csv_lines(parsed: DataFrame) -> DataFrame:
    """``line, is_header``: the text lines of the flat pet CSV, header once."""
    spark = parsed.sparkSession
    header = spark.createDataFrame([(csv_header(list(PET_CSV_COLUMNS)), True)], "line string, is_header boolean")
    body = csv_lines(flatten_pets(parsed), PET_CSV_COLUMNS).withColumn("is_header", F.lit(False))
    return header.unionByName(body)


# XML --------------------------------------------------------------------------------------------


def column_positions(records: DataFrame) -> DataFrame:
    """``column, position``: the wide CSV header, names in code-point order (binary string order)."""
    names = food_cells(records).select("column").distinct()
    return names.select("column", F.row_number().over(Window.orderBy("column")).cast("int").alias("position"))


def flatten_foods(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One text row per record, one column per discovered (or given) name in code-point order."""
    cells = with_cells(records)
    return wide_rows(cells, column_names(cells) if columns is None else sorted(columns))


def write_flat_foods(cells: DataFrame, path: str, columns: Sequence[str]) -> int:
    """Write the wide food CSV with the given header and return its number of rows."""
    return write_csv_lines(wide_values(cells, columns).select(csv_line_of(F.col("values"))), path, columns, from_written=True)


def written_food_cells(docs: DataFrame) -> DataFrame:
    """Every record's cells, written once: the header, the CSV and the wide rows all come from this table."""
    return materialize(with_cells(food_records(docs)), "food-cells")


def flatten_all(pet_docs: DataFrame, food_docs: DataFrame, out_dir: str) -> DataFrame:
    """Both flatteners as one job; the two parts run concurrently. Returns ``output, rows``."""
    spark = pet_docs.sparkSession

    def pets() -> int:
        return write_flat_pets(parse_pet_documents(pet_docs), f"{out_dir}/{PETS_CSV}")

    def nutrition() -> int:
        cells = written_food_cells(food_docs)
        return write_flat_foods(cells, f"{out_dir}/{NUTRITION_CSV}", column_names(cells))

    with ThreadPoolExecutor(max_workers=2) as pool:
        pets_rows, food_rows = pool.submit(pets), pool.submit(nutrition)
        rows = [("pets", pets_rows.result()), ("nutrition", food_rows.result())]
    return spark.createDataFrame(rows, "output string, rows long")


def flatten_food_export(spark: SparkSession, path: str) -> DataFrame:
    """``record_no, depth, column, value``: what every record of one huge XML file sets."""
    records = export_records(spark, path).withColumn("doc_id", F.lit(None))
    return with_cells(records, "depth").select("record_no", "depth", F.inline("cells")).select("record_no", "depth", "column", "value")


# Jobs over a folder of tables -------------------------------------------------------------------


def _pets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pet_documents(read_table(spark, data_dir, "pet_documents"))


def _food_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_over_cores(read_table(spark, data_dir, "food_documents").select("doc_id", "body"))


def _foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return food_records(_food_documents(spark, data_dir))


def json_document_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pet document parsed into its declared record list."""
    return _pets(spark, data_dir)


def pet_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pet_records(_pets(spark, data_dir))


def explode_fav_foods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_fav_foods(_pets(spark, data_dir))


def flatten_pet_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all pet documents and write the pet CSV; returns the flat rows."""
    parsed = _pets(spark, data_dir)
    write_flat_pets(parsed, f"{output_folder(spark, 'flatten_pet_documents')}/{PETS_CSV}")
    return flatten_pets(parsed)


def pet_csv_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pet_csv_lines(_pets(spark, data_dir))


def xml_record_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _foods(spark, data_dir).select("doc_id", "record_no", "depth", F.size("children").alias("n_children"))


def food_documents_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return food_cells(_foods(spark, data_dir)).select("doc_id", "record_no", "column", "value")


def food_column_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_positions(_foods(spark, data_dir))


def food_attribute_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_attributes(_foods(spark, data_dir))


def food_group_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    long = food_cells(_foods(spark, data_dir))
    return long.where(F.col("kind") == "group").select(
        "doc_id", "record_no", F.col("grp").alias("group"), "column", "value"
    )


def food_leaf_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    long = food_cells(_foods(spark, data_dir))
    return long.where(F.col("kind") == "leaf").select("doc_id", "record_no", "column", "value")


def food_repeated_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_tags(_foods(spark, data_dir))


def species_top_foods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five favourite foods that most pets of each species share."""
    return species_top_foods(_pets(spark, data_dir))


def food_daily_value_percent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nutrition labels: the share of its document's daily values that each food record supplies, in percent."""
    return daily_value_percents(food_records(_food_documents(spark, data_dir), with_daily_values=True))


def flatten_food_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all nutrition documents and write the wide CSV; returns the wide rows."""
    cells = written_food_cells(_food_documents(spark, data_dir))
    names = column_names(cells)
    write_flat_foods(cells, f"{output_folder(spark, 'flatten_food_documents')}/{NUTRITION_CSV}", names)
    return wide_rows(cells, names)


def flatten_all_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_all(
        read_table(spark, data_dir, "pet_documents"),
        _food_documents(spark, data_dir),
        output_folder(spark, "flatten_all_documents"),
    )


# Reference SQL (DuckDB) over ``pet_documents``: each pets element with its 1-based position.
PET_RECORDS_CTE = """
WITH docs AS (
  SELECT doc_id, CAST(json_extract(body, '$.pets') AS JSON[]) AS pets FROM pet_documents
), recs AS (
  SELECT doc_id, unnest(pets) AS rec, generate_subscripts(pets, 1) AS record_no FROM docs
), fields AS (
  SELECT doc_id, CAST(record_no AS INTEGER) AS record_no,
         coalesce(json_extract_string(rec, '$.name'), '') AS name,
         coalesce(json_extract_string(rec, '$.species'), '') AS species,
         coalesce(json_extract_string(rec, '$.birthYear'), '') AS birthYear,
         coalesce(json_extract_string(rec, '$.photo'), '') AS photo,
         CASE WHEN json_type(rec, '$.favFoods') = 'ARRAY'
              THEN CAST(json_extract(rec, '$.favFoods') AS JSON[]) ELSE [] END AS foods
  FROM recs
)
"""

PET_RECORDS_SQL = PET_RECORDS_CTE + """
SELECT doc_id, record_no, name, species, birthYear, photo, CAST(len(foods) AS INTEGER) AS n_fav_foods FROM fields
"""

EXPLODE_FAV_FOODS_SQL = PET_RECORDS_CTE + """
, expanded AS (
  SELECT doc_id, record_no, unnest(CASE WHEN len(foods) = 0 THEN [NULL::JSON] ELSE foods END) AS food,
         unnest(CASE WHEN len(foods) = 0 THEN [NULL::INTEGER] ELSE generate_series(1, len(foods)) END) AS food_no
  FROM fields
)
SELECT doc_id, record_no, CAST(food_no AS INTEGER) AS food_no, coalesce(food ->> '$', '') AS favFood FROM expanded
"""

FLATTEN_PET_DOCUMENTS_SQL = PET_RECORDS_CTE + """
, expanded AS (
  SELECT birthYear, name, photo, species,
         unnest(CASE WHEN len(foods) = 0 THEN [NULL::JSON] ELSE foods END) AS food
  FROM fields
)
SELECT birthYear, coalesce(food ->> '$', '') AS favFood, name, photo, species FROM expanded
"""

_PLAIN = r"lower(regexp_replace({}, '^[\s\p{{Z}}\x{{0b}}\x{{85}}\x{{1c}}-\x{{1f}}]+|[\s\p{{Z}}\x{{0b}}\x{{85}}\x{{1c}}-\x{{1f}}]+$', '', 'g'))"

SPECIES_TOP_FOODS_SQL = PET_RECORDS_CTE + f"""
, listed AS (
  SELECT DISTINCT doc_id, record_no, {_PLAIN.format("species")} AS species, {_PLAIN.format("food ->> '$'")} AS food
  FROM (SELECT doc_id, record_no, species, unnest(foods) AS food FROM fields)
), ranked AS (
  SELECT species, food, count(*) AS pets, row_number() OVER (PARTITION BY species ORDER BY count(*) DESC, encode(food)) AS rank
  FROM listed WHERE species <> '' AND food <> '' GROUP BY species, food
)
SELECT species, CAST(rank AS INTEGER) AS rank, food, pets FROM ranked WHERE rank <= 5
"""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from thermalake.operators.flatten import explode_fav_foods, flatten_pets, pet_records, species_top_foods
from thermalake.operators.foods import column_names, daily_value_percents, energy_attributes, food_cells, repeated_tags, with_cells
from thermalake.plans.documents import (
    column_positions,
    flatten_foods,
    pet_csv_lines,
    write_flat_foods,
    write_flat_pets,
)
from thermalake.sources.json_documents import parse_pet_documents
from thermalake.sources.xml_documents import food_records


def docs(spark, bodies):
    return spark.createDataFrame([(i + 1, b) for i, b in enumerate(bodies)], "doc_id long, body string")


def test_json_empty_documents_give_no_rows(spark):
    parsed = parse_pet_documents(docs(spark, ["{}", '{"pets": []}']))
    assert flatten_pets(parsed).count() == 0
    rows = {r["doc_id"]: r["pets"] for r in parsed.collect()}
    assert rows[1] is None and rows[2] == []


def test_json_missing_fields_and_lists(spark):
    body = (
        '{"pets": [{"name": null, "species": "Cat", "birthYear": 2016, "color": "red"},'
        ' {"name": "a", "favFoods": null}, {"name": "b", "favFoods": []},'
        ' {"name": "c", "favFoods": ["x", "x", null], "birthYear": "1.50", "tags": {"k": 1}}]}'
    )
    parsed = parse_pet_documents(docs(spark, [body]))
    flat = sorted(tuple(r) for r in flatten_pets(parsed).collect())
    assert flat == sorted(
        [
            ("2016", "", "", "", "Cat"),
            ("", "", "a", "", ""),
            ("", "", "b", "", ""),
            ("1.50", "x", "c", "", ""),
            ("1.50", "x", "c", "", ""),
            ("1.50", "", "c", "", ""),
        ]
    )
    recs = {r["record_no"]: r for r in pet_records(parsed).collect()}
    assert recs[1]["name"] == "" and recs[1]["n_fav_foods"] == 0 and recs[4]["n_fav_foods"] == 3
    foods = sorted((r["record_no"], r["food_no"], r["favFood"]) for r in explode_fav_foods(parsed).collect())
    assert foods[:3] == [(1, None, ""), (2, None, ""), (3, None, "")]
    assert foods[3:] == [(4, 1, "x"), (4, 2, "x"), (4, 3, "")]


def test_json_keeps_text_of_scalars(spark):
    given = ["2016", '"2016"', '"0x7"', "1.50", "1e3", "-0.0", "true", '"a \\" 1.50, [7]"', '"\\\\"']
    body = '{"pets": [' + ", ".join('{"birthYear": %s}' % g for g in given) + "]}"
    parsed = parse_pet_documents(docs(spark, [body]))
    assert [r["birthYear"] for r in flatten_pets(parsed).collect()] == ["2016", "2016", "0x7", "1.50", "1e3", "-0.0", "true", 'a " 1.50, [7]', "\\"]


def test_json_long_body(spark):
    name = 'x1 \\" ' * 80_000
    parsed = parse_pet_documents(docs(spark, ['{"pets": [{"name": "%s", "birthYear": 2.50}]}' % name]))
    row = flatten_pets(parsed).first()
    assert row["name"] == name.replace("\\", "") and row["birthYear"] == "2.50"


@pytest.mark.parametrize("body", ['{"pets": [{"name": "a"}', '{"pets": [{"favFoods": "xy"}]}', "{'pets': []}"])
def test_json_malformed_fails(spark, body):
    with pytest.raises(Exception):
        flatten_pets(parse_pet_documents(docs(spark, [body]))).collect()


@pytest.mark.parametrize("body", ["", "{} x", "{}, {}", "{} {}", "7", '{"a": 01}'])
def test_json_other_than_one_object_fails_even_a_count(spark, body):
    with pytest.raises(Exception):
        parse_pet_documents(docs(spark, [body])).count()


def test_failed_run_keeps_the_previous_csv(spark, scratch_dir):
    out = os.path.join(scratch_dir, "pets.csv")

    def text():
        return b"".join(open(f, "rb").read() for f in sorted(glob.glob(os.path.join(out, "part-*"))))

    assert write_flat_pets(parse_pet_documents(docs(spark, ['{"pets": [{"name": "a"}]}'])), out) == 1
    before = text()
    with pytest.raises(Exception):
        write_flat_pets(parse_pet_documents(docs(spark, ['{"pets": [{"name": "b"}]}', "{"])), out)
    assert text() == before
    write_flat_pets(parse_pet_documents(docs(spark, ['{"pets": [{"name": "c"}]}'])), out)
    assert b",c," in text() and b",a," not in text()


def test_pet_csv_exact_dialect(spark, scratch_dir):
    # Made-up pet names holding markup, commas, quotes and a line break.
    body = '{"pets": [{"name": "<b>Rex</b>, jr", "species": "dog \\"x\\"", "favFoods": ["a\\nb", ""], "photo": " p "}]}'
    parsed = parse_pet_documents(docs(spark, [body]))
    lines = {(r["line"], r["is_header"]) for r in pet_csv_lines(parsed).collect()}
    assert lines == {
        ("birthYear,favFood,name,photo,species", True),
        (',"a\nb","<b>Rex</b>, jr", p ,"dog ""x"""', False),
        (',,"<b>Rex</b>, jr", p ,"dog ""x"""', False),
    }
    out = os.path.join(scratch_dir, "pets.csv")
    write_flat_pets(parsed, out)
    text = b"".join(open(f, "rb").read() for f in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert text.startswith(b"birthYear,favFood,name,photo,species\r\n")
    assert text.count(b"\r\n") == 3 and b'"a\nb"' in text


XML = """<?xml version="1.0"?>
<nutrition>
  <daily-values><fiber units="g">28</fiber></daily-values>
  <food>
    <name> Plum Jam </name><mfr>first</mfr><mfr>Hill &amp; Dale</mfr>
    <serving units="spoon"> 007 </serving>
    <calories total="48"/>
    <vitamins><a>0</a><c>2</c></vitamins><vitamins><a>3</a></vitamins>
    <minerals/>
    <note/>
    <origin>farm<kind>wild</kind><lot>1<code>9</code>tail</lot></origin>
  </food>
  <section name="s"><food><name>Rye</name><n>o</n></food></section>
  <food/>
</nutrition>"""


def test_xml_record_rules(spark):
    records = food_records(docs(spark, [XML]))
    shape = [(r["record_no"], r["depth"], len(r["children"])) for r in records.orderBy("record_no").collect()]
    assert shape == [(1, 1, 10), (2, 2, 2), (3, 1, 0)]
    cells = {(r["record_no"], r["column"]): (r["value"], r["kind"], r["grp"]) for r in food_cells(records).collect()}
    assert cells == {
        (1, "name"): ("Plum Jam", "leaf", None),
        (1, "mfr"): ("Hill & Dale", "leaf", None),
        (1, "serving"): ("007", "leaf", None),
        (1, "calories_total"): ("48", "attribute", None),
        (1, "calories_fat"): ("", "attribute", None),
        (1, "vitamins_a"): ("3", "group", "vitamins"),
        (1, "vitamins_c"): ("2", "group", "vitamins"),
        (1, "note"): ("", "leaf", None),
        (1, "origin_kind"): ("wild", "group", "origin"),
        (1, "origin_lot"): ("1", "group", "origin"),
        (2, "name"): ("Rye", "leaf", None),
        (2, "n"): ("o", "leaf", None),
    }
    assert {(r["record_no"], r["tag"], r["occurrences"]) for r in repeated_tags(records).collect()} == {(1, "mfr", 2), (1, "vitamins", 2)}


def test_xml_attributes_are_not_leaves(spark):
    food = '<food><calories total="1"/><calories total="5" fat=" 2"/><calories_total>9</calories_total></food>'
    records = food_records(docs(spark, [f"<nutrition>{food}<food/></nutrition>"]))
    found = energy_attributes(records).orderBy("record_no").collect()
    assert [tuple(r)[2:] for r in found] == [("5", " 2"), ("", "")]
    assert {r["column"]: r["value"] for r in food_cells(records).collect()} == {"calories_total": "9", "calories_fat": " 2"}


def test_xml_wide_flatten_and_column_set(spark, scratch_dir):
    # Tags that differ only by case, and a tag with a dot.
    other = "<nutrition><food><n><k>1</k></n><Z>z</Z><z>y</z><a.b>x</a.b></food></nutrition>"
    recs = food_records(docs(spark, [XML, other]))
    cols = [r["column"] for r in column_positions(recs).orderBy("position").collect()]
    assert cols == sorted(cols) == column_names(with_cells(recs)) and {"Z", "z", "a.b", "n", "n_k"} < set(cols)
    wide = flatten_foods(recs)
    assert wide.columns == cols
    rows = [dict(zip(cols, r)) for r in wide.collect()]
    assert len(rows) == 4
    assert [{k: v for k, v in r.items() if v} for r in rows if r["n_k"]] == [{"n_k": "1", "Z": "z", "z": "y", "a.b": "x"}]
    out = os.path.join(scratch_dir, "nutrition.csv")
    assert write_flat_foods(with_cells(recs), out, cols) == 4
    parts = [open(f, "rb").read() for f in sorted(glob.glob(os.path.join(out, "part-*")))]
    assert parts[0] == (",".join(cols) + "\r\n").encode()
    expected = [",".join(r.values()) for r in rows]
    assert sorted(b"".join(parts[1:]).decode().split("\r\n")[:-1]) == sorted(expected)


def test_flatten_all_reports_written_rows(spark, scratch_dir):
    from thermalake.plans.documents import flatten_all

    pets = docs(spark, ['{"pets": [{"favFoods": ["x", "y"]}, {}]}', "{}"])
    found = flatten_all(pets, docs(spark, [XML]), scratch_dir)
    assert {tuple(r) for r in found.collect()} == {("pets", 3), ("nutrition", 3)}
    assert sorted(os.listdir(scratch_dir)) == ["nutrition_flat.csv", "pets_flat.csv"]


def test_xml_malformed_fails(spark):
    with pytest.raises(Exception):
        food_records(docs(spark, ["<nutrition><food></nutrition>"])).collect()


def test_align_columns_sorts_and_fills(spark):
    from thermalake.operators.flatten import align_columns

    a = spark.createDataFrame([("1",)], "b string")
    b = spark.createDataFrame([("2", "3"), ("2", "3")], "Z string, a string")
    out = align_columns(a, b)
    assert out.columns == ["Z", "a", "b"]
    assert sorted(tuple(r) for r in out.collect()) == [("", "", "1"), ("2", "3", ""), ("2", "3", "")]


def test_written_csv_reads_back_exactly(spark, scratch_dir):
    from thermalake.operators.sinks import write_csv
    from thermalake.sources.csv_files import read_written_csv

    # Made-up values with quotes, commas, line breaks and empty cells.
    rows = [("a,b", 'q"x', "l\nm"), ("", " p ", None), ("id", "x", "y")]
    df = spark.createDataFrame(rows, "x string, y string, z string").repartition(3)
    out = os.path.join(scratch_dir, "t.csv")
    write_csv(df, out, ["x", "y", "z"])
    back = sorted(tuple(r) for r in read_written_csv(spark, out, ["x", "y", "z"]).collect())
    assert back == sorted([("a,b", 'q"x', "l\nm"), ("", " p ", ""), ("id", "x", "y")])


def test_csv_files_bound_by_their_headers(spark, scratch_dir):
    from thermalake.plans.ingest import scan_reading_lines
    from thermalake.sources.csv_files import read_csv_lines

    folder = os.path.join(scratch_dir, "up")
    os.makedirs(os.path.join(folder, "g1"))
    with open(os.path.join(folder, "g1", "a.csv"), "w") as f:
        f.write('id,temp,room_id/id,noted_date,out/in\nr1,20.5,"Room 1, east",1-7-2024 9:5,In\n')
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("out/in,noted_date,id,temp,room_id/id,fw\nout,2-7-2024 10:10,r2,NA,Room 2,v9\n")
    got = {(r["file_name"], r["line_no"]): (r["id"], r["room_id"], r["temp"]) for r in scan_reading_lines(read_csv_lines(spark, folder)).collect()}
    assert got == {("g1/a.csv", 2): ("r1", "Room 1, east", "20.5"), ("b.csv", 2): ("r2", "Room 2", None)}


def test_top_foods_of_each_species(spark):
    pets = [("Dog ", ["Bone", " bone\t", "Ham"]), ("dog", ["ham", "Äpfel", None, ""]), ("DOG", ["a", "b", "Z", "c"]), ("", ["x"]), (None, ["x"]), ("cat", None), ("cat", [])]
    body = json.dumps({"pets": [{"species": s, "favFoods": f} for s, f in pets]})
    docs = spark.createDataFrame([(1, "f", body), (2, "f", "{}")], "doc_id long, file_name string, body string")
    got = [tuple(r) for r in species_top_foods(parse_pet_documents(docs)).orderBy("species", "rank").collect()]
    assert got == [("dog", 1, "ham", 2), ("dog", 2, "a", 1), ("dog", 3, "b", 1), ("dog", 4, "bone", 1), ("dog", 5, "c", 1)]


def test_daily_value_percents(spark):
    body = """<nutrition><daily-values><fiber units="g">25</fiber><sodium> 2400 </sodium><carb>0</carb><fat>x</fat><fiber>50</fiber><a>10</a></daily-values>
      <food><fiber> 007 </fiber><sodium>1.5g</sodium><carb>3</carb><fat>1</fat><Fiber>1</Fiber><vitamins><a>5</a></vitamins></food>
      <section><food><fiber>1</fiber><fiber>2.5</fiber><sodium>-24</sodium></food><food/></section></nutrition>"""
    docs = spark.createDataFrame([(1, body), (2, "<nutrition><food><fiber>1</fiber></food></nutrition>")], "doc_id long, body string")
    got = sorted(tuple(r) for r in daily_value_percents(food_records(docs, with_daily_values=True)).collect())
    assert got == [(1, 1, "fiber", 7.0, 50.0, "", 14.0), (1, 2, "fiber", 2.5, 50.0, "", 5.0), (1, 2, "sodium", -24.0, 2400.0, "", -1.0)]

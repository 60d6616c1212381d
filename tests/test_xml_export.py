"""Records of one large XML file, cut into small chunks at every possible place."""

import os

import pytest
from pyspark.errors import PySparkException

from thermalake.plans.documents import flatten_food_export
from thermalake.sources.xml_documents import food_records_of
from thermalake.sources.xml_export import export_records

# Made up for the test: markup inside comments, CDATA and attributes, records inside records, empty records.
EXPORT = """<?xml version="1.0"?><!-- <food> no record -->
<export>
<nutrition><daily-values note="a > b"><fat units='"/>'>65</fat></daily-values>
<food><name>Avocado &amp; Dip</name><calories total="110" fat="100"/><!-- </food> <b> --><vitamins><a>0</a><c>1</c></vitamins></food>
<food/><food note="x/>y"><name><![CDATA[<food> & </name>]]></name>
  <food><name>Inner</name><food ><name>Innermost</name></food ></food><name>Last</name></food>
</nutrition><!-- <nutrition> <food>
--><section><deep><food><name>Übergröße 東京</name></food></deep><food><name>Shallow</name></food></section><foods><food-x/></foods>
<?note <food> ?></export><!-- the end -->
"""


def write(scratch_dir, text):
    path = os.path.join(scratch_dir, "export.xml")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def plain(value):
    return value.asDict(recursive=True) if hasattr(value, "asDict") else value


def records(spark, path, size):
    found = export_records(spark, path, size).orderBy("record_no").collect()
    return [{**plain(r), "children": [{**c, "attributes": sorted(c["attributes"].items())} for c in map(plain, r.children)]} for r in found]


@pytest.mark.parametrize("size, part_bytes", [(1, "128m"), (1, "100b"), (40, "333b"), (97, "128m"), (1 << 20, "128m")])
def test_records_do_not_depend_on_cuts(spark, scratch_dir, size, part_bytes):
    path, key = write(scratch_dir, EXPORT), "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, part_bytes)
    try:
        expected = food_records_of(EXPORT)
        for child in (child for record in expected for child in record["children"]):
            child["attributes"].sort()
        assert len(expected) == 7 and records(spark, path, size) == expected
    finally:
        spark.conf.set(key, before)


def test_last_setting_wins_and_depth_counts_from_the_root(spark, scratch_dir):
    cells = flatten_food_export(spark, write(scratch_dir, EXPORT)).where("record_no IN (3, 6)")
    assert {tuple(r) for r in cells.collect()} == {
        (3, 2, "name", "Last"), (3, 2, "food_name", "Inner"), (3, 2, "food_food", ""), (6, 3, "name", "Übergröße 東京"),
    }


def test_a_root_is_no_record(spark, scratch_dir):
    assert records(spark, write(scratch_dir, "<food><name>x</name><food/></food>"), 10) == [{"record_no": 1, "depth": 1, "children": []}]


@pytest.mark.parametrize(
    "text",
    ["", "no markup", "<a><food></a></food>", "<a><food/>", "<a/><food/>", "<a>&b</a>", "<a><food>&nbsp;</food></a>", "<a></a></b>", "<a><!-- </a>", "<a x=1></a>", "<a><food></foo></food></a>", "<a>b<</a>"],
)
@pytest.mark.parametrize("size", [1, 1000])
def test_malformed_files_fail(spark, scratch_dir, text, size):
    with pytest.raises((ValueError, PySparkException)):
        export_records(spark, write(scratch_dir, text), size).collect()

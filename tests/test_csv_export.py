"""CSV files with line breaks in quoted fields, against Python's csv module."""

import csv
import io
import random

import pyarrow as pa
import pytest

from thermalake.sources.csv_export import joined_lines, read_csv_export


def written(rows):
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows(rows)
    return out.getvalue()


@pytest.mark.parametrize("part_bytes", ["64", "100000"])
def test_records_of_one_file_read_by_many_tasks(spark, scratch_dir, part_bytes):
    rng = random.Random(6)
    field = lambda: "".join(rng.choice(["a", ",", '"', "\n", "\r", "é", " ", "\n\n", '""', '","']) for _ in range(rng.randrange(12)))
    rows = [(str(i), field(), field()) for i in range(400)] + [("long", "x\n" * 500, '"' * 301)]
    path = f"{scratch_dir}/export.csv"
    with open(path, "w", newline="") as f:
        f.write(written([("id", "file,name", "body"), *rows]))
    settings = {"spark.sql.files.maxPartitionBytes": part_bytes, "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = {r.id: r for r in read_csv_export(spark, path).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {i: (r["file,name"], r.body) for i, r in got.items()} == {i: (a, b) for i, a, b in rows}
    line = 2
    for i, a, b in rows:
        breaks = (a + b).count("\n")
        assert (got[i].first_line, got[i].last_line) == (line, line + breaks)
        line += breaks + 1


def test_open_quotes_and_empty_files(spark, scratch_dir):
    with open(f"{scratch_dir}/open.csv", "w") as f:
        f.write('a,b\n1,"never closed\n2,x\n')
    with pytest.raises(ValueError, match="never closed"):
        read_csv_export(spark, f"{scratch_dir}/open.csv")
    open(f"{scratch_dir}/empty.csv", "w").close()
    assert read_csv_export(spark, f"{scratch_dir}/empty.csv").collect() == []


@pytest.mark.parametrize("rows", [1, 3, 4, 100])
def test_only_records_at_the_edges_of_a_task_are_left_to_group(rows):
    starts = [3, 3, 6, 7, 7, 7, 7, 7, 12, 13, 13]  # lines 4 to 14; then 20 to 22, from another place
    lines = [(4 + i, f"l{4 + i}", s) for i, s in enumerate(starts)] + [(20, "l20", 20), (21, "", 21), (22, "l22", 22)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("line_no", "value", "start"), x)) for x in lines[i : i + rows]]) for i in range(0, len(lines), rows)]
    got = [tuple(r.values()) for b in joined_lines(iter(batches)) for r in b.to_pylist()]
    assert got == [
        (3, 4, 5, False, "l4\nl5"), (6, 6, 6, True, "l6"), (7, 7, 11, True, "l7\nl8\nl9\nl10\nl11"), (12, 12, 12, True, "l12"),
        (13, 13, 14, False, "l13\nl14"), (20, 20, 20, True, "l20"), (21, 21, 21, True, ""), (22, 22, 22, False, "l22"),
    ]

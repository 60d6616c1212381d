"""Large CSV exports whose quoted fields hold line breaks.

Spark's CSV reader gives such a file to one task, as only a reader from the start knows whether a line break is inside
a field. Here all tasks read lines. Each part of the file counts its quotes; running sums over the parts then tell
which lines begin a record (an even number of quotes lies before them), and a record's lines are put together again.
They follow each other, so a task joins them as it reads; only records that lie in several tasks' lines are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermalake.functions.let import let
from thermalake.session import materialize

# Stands for a comma between fields; text of an export can't hold it, as it is no character.
_BETWEEN = "\uffff\ufffe\uffff"


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record as an array; quoted ones exactly as they were before quoting.

    Cut at its quotes, a record alternates between what is outside and inside of quotes. An empty piece outside, with
    quoted text on both sides, was a doubled quote.
    """

    def plain(pieces: Column) -> Column:
        inner = lambda i: (i > 0) & (i < F.size(pieces) - 1)
        outside = lambda piece, i: F.when((piece == "") & inner(i), F.lit('"')).otherwise(F.replace(piece, F.lit(","), F.lit(_BETWEEN)))
        return F.array_join(F.transform(pieces, lambda piece, i: F.when(i % 2 == 1, piece).otherwise(outside(piece, i))), "")

    return F.split(let(F.split(record, '"', -1), plain), _BETWEEN, -1)


_LINE = "part long, number long, quotes long, even_start long, odd_start long, value string"


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with its number in its part of the file; lines come in their order.

    ``even_start`` is the last line up to it with an even number of quotes before it in the part, ``odd_start`` the
    last with an odd one (-1 for none). One of them begins the line's record, depending on the parts before.
    """
    part, lines, quotes, last = None, 0, 0, [-1, -1]
    for batch in batches:
        found = pc.fill_null(pc.count_substring(batch["value"], '"'), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        parts = batch["part"].to_numpy()
        cuts = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist(), len(parts)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if parts[a] != part:
                part, lines, quotes, last = parts[a], 0, 0, [-1, -1]
            numbers, until = np.arange(lines, lines + b - a), quotes + np.cumsum(found[a:b])
            before = (until - found[a:b]) % 2
            starts = [np.maximum(np.maximum.accumulate(np.where(before == odd, numbers, -1)), last[odd]) for odd in (0, 1)]
            columns = [pa.array(x, pa.int64()) for x in (parts[a:b], numbers, found[a:b], *starts)]
            yield pa.RecordBatch.from_arrays([*columns, batch["value"].slice(a, b - a)], [c.split()[0] for c in _LINE.split(", ")])
            lines, quotes, last = lines + b - a, int(until[-1]), [int(x[-1]) for x in starts]


_PIECE = "start long, first long, last long, whole boolean, text string"


def joined_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines (``line_no, value, start``) that follow each other in one record as one text, from line ``first`` to ``last``.

    It is the ``whole`` record if its first line is there and the next record's first line comes right after it. A task
    holds a batch of lines and the record that is still open.
    """
    names = [c.split()[0] for c in _PIECE.split(", ")]
    start, first, last, texts = -1, -1, -1, []

    def piece_batch(starts, firsts, lasts, whole, text):
        return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in (starts, firsts, lasts)), pa.array(whole, pa.bool_()), text], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        starts, numbers = batch["start"].to_numpy(), batch["line_no"].to_numpy()
        new = np.flatnonzero((starts[1:] != starts[:-1]) | (numbers[1:] != numbers[:-1] + 1)) + 1
        cuts = np.concatenate([[0], new, [len(starts)]])
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), batch["value"]), "\n")
        starts, firsts, lasts = starts[cuts[:-1]], numbers[cuts[:-1]], numbers[cuts[1:] - 1]
        if texts and starts[0] == start and firsts[0] == last + 1:
            last = int(lasts[0])
            texts.append(text[0].as_py())
            starts, firsts, lasts, text = starts[1:], firsts[1:], lasts[1:], text[1:]
            if not len(starts):
                continue
        if texts:
            whole = first == start and firsts[0] == last + 1
            yield piece_batch([start], [first], [last], [whole], pa.array(["\n".join(texts)], text.type))
        yield piece_batch(starts[:-1], firsts[:-1], lasts[:-1], (firsts[:-1] == starts[:-1]) & (firsts[1:] == lasts[:-1] + 1), text[:-1])
        start, first, last, texts = int(starts[-1]), int(firsts[-1]), int(lasts[-1]), [text[-1].as_py()]
    if texts:
        yield piece_batch([start], [first], [last], [False], pa.array(["\n".join(texts)], pa.string()))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record, first_line, last_line`` of a CSV file, header included; lines end at LF only and count from 1.

    The driver sees nothing of the file; the sums run over one row for each part that Spark reads of it. A quote that
    is never closed fails the run.
    """
    text = spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_block_start").alias("part"), "value")
    lines = materialize(text.mapInArrow(_numbered, _LINE), "csv-lines")

    # For each part: the lines before it, whether a quote is open at its start, and where the open record began.
    parts = lines.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("quotes").alias("quotes"), F.max("even_start").alias("even_start"), F.max("odd_start").alias("odd_start"))
    upto, earlier = Window.orderBy("part"), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.select(
        "part", "even_start", "odd_start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).alias("open"), (F.sum("quotes").over(upto) % 2).alias("still_open"),
    )
    start = F.when(F.col("open") == 0, F.col("even_start")).otherwise(F.col("odd_start"))
    start = F.when(start >= 0, F.col("before") + start)
    placed = materialize(placed.select("part", "before", "open", "still_open", F.last(start, ignorenulls=True).over(earlier).alias("carried")), "csv-parts")
    last = placed.orderBy(F.desc("part")).first()
    if last and last.still_open:
        raise ValueError(f"a quote in {path} is never closed")

    owned = lines.join(F.broadcast(placed), "part").select((F.col("before") + F.col("number")).alias("line_no"), "value", F.coalesce(start, "carried").alias("start"))
    pieces = materialize(owned.mapInArrow(joined_lines, _PIECE), "csv-records")
    cut = pieces.where(~F.col("whole")).groupBy("start").agg(F.sort_array(F.collect_list(F.struct("first", "text"))).alias("pieces"), F.max("last").alias("last"))
    records = pieces.where("whole").select("text", "start", "last").unionByName(cut.select(F.array_join("pieces.text", "\n").alias("text"), "start", "last"))
    return records.select(F.col("text").alias("record"), (F.col("start") + 1).alias("first_line"), (F.col("last") + 1).alias("last_line"))


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file under its header's names, all text, with ``first_line`` and ``last_line``."""
    records = read_csv_records(spark, path)
    header = records.where("first_line = 1").select(csv_fields(F.col("record"))).first()
    names = header[0] if header else []
    fields = records.where("first_line > 1").select(csv_fields(F.col("record")).alias("fields"), "first_line", "last_line")
    return fields.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(names)], "first_line", "last_line")

"""Deal documents into shards of near-equal size by a minimax contiguous partition.

Equal texts form a group that must stay whole. Groups are ordered by a hash of their text and gathered, in
that order, in a fixed number of hash ranges, the atoms of the partition. The smallest shard capacity for
which a greedy walk over the atoms needs no more than the wanted shards is found by binary search; shards are
cut where that walk cuts.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermalake.llm.words import text_of

ATOM_BITS = 16


def greedy_cuts(sums: list[int], capacity: int, n_shards: int) -> list[int] | None:
    """Ends of the shards that a greedy walk fills up to ``capacity``; None if they don't hold all atoms.

    ``sums`` are the running sums of the atoms' sizes, starting with 0.
    """
    cuts, at = [], 0
    for _ in range(n_shards):
        at = bisect_right(sums, sums[at] + capacity) - 1
        cuts.append(at)
    return cuts if at == len(sums) - 1 else None


def minimax_cuts(sizes: list[int], n_shards: int) -> list[int]:
    """Ends of contiguous shards whose largest sum is the smallest possible."""
    sums = [0, *accumulate(sizes)]
    low, high = max([0, *sizes, -(-sums[-1] // n_shards)]), sums[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if greedy_cuts(sums, middle, n_shards) else (middle + 1, high)
    return greedy_cuts(sums, low, n_shards)


def text_bytes(text: Column) -> Column:
    return F.octet_length(text).cast("long")


def assign_shards(docs: DataFrame, n_shards: int = 24, overhead: int = 8, rows_per_cell: int = 200_000) -> DataFrame:
    """The documents with ``size``, ``shard`` and ``slot`` (their place in the shard, gapless from 0).

    ``size`` is the UTF-8 length of the text (null: none) plus ``overhead``. Slots are numbered in cells of
    about ``rows_per_cell`` rows, so that no shard and no group of copies is sorted by one task; equal rows
    share their cell and may swap slots. Input columns named like an added one are replaced. The number of
    atoms is fixed, so the driver sees 65,536 sums at most.
    """
    text = text_of()
    names = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    place = F.xxhash64(text)
    sized = docs.select(
        *[F.col(f"`{c}`") for c in names],
        (text_bytes(text) + overhead).alias("size"),
        F.shiftrightunsigned(place, 64 - ATOM_BITS).cast("int").alias("_atom"),
        F.xxhash64("doc_id", text).alias("_row"),
    )
    atoms = {r["_atom"]: r for r in sized.groupBy("_atom").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()}
    order = sorted(atoms)
    cuts = minimax_cuts([atoms[a].bytes for a in order], n_shards)
    firsts = [0, *cuts[:-1]]
    most = max([1, *(sum(atoms[a]["rows"] for a in order[b:e]) for b, e in zip(firsts, cuts))])
    n_cells = -(-most // rows_per_cell)
    # The first atom of each shard that has one; later shards win where a cut repeats.
    begins = [(order[b], s) for s, (b, e) in enumerate(zip(firsts, cuts)) if e > b]
    shard = F.lit(0)
    for first, number in begins:
        shard = F.when(F.col("_atom") >= first, F.lit(number)).otherwise(shard)
    dealt = sized.withColumn("shard", shard.cast("int")).withColumn("_cell", F.pmod("_row", F.lit(n_cells)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "_cell").count().select("shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_cell").orderBy("_atom", "_row")
    numbered = dealt.withColumn("_number", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(offsets), ["shard", "_cell"]).select(
        *[F.col(f"`{c}`") for c in names], "size", "shard", (F.col("_before") + F.col("_number")).alias("slot")
    )

"""Mix sources to target weights by a multivariate-hypergeometric splitting tree.

Documents of a source fall into blocks by a hash. Whole passes over the source and a last partial pass make
up its quota of blocks; the quotas of all sources are then split between the two halves of the output shards
by a multivariate-hypergeometric draw, again and again, until each shard has its exact number of blocks from
each source. Every shard takes its number from the source's permuted block sequence, so draws are disjoint,
and orders its documents by a hash.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermalake.llm.joins import small_side
from thermalake.llm.words import text_of, word_count
from thermalake.session import materialize

PLAN = T.StructType(
    [
        T.StructField("mix_source", T.StringType()),
        T.StructField("source_size", T.LongType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("n_blocks", T.LongType()),
        T.StructField("block", T.LongType()),
        T.StructField("shards", T.ArrayType(T.IntegerType())),
    ]
)


def source_targets(sizes: list[int], weights: list[float], max_repeats: float = 3) -> list[float]:
    """Share the sum of ``sizes`` by weight; what is above ``max_repeats`` times a size is shared anew."""
    caps = [max_repeats * s for s in sizes]
    targets, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free and left > 0:
        per_weight = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * per_weight >= caps[i]}
        if not full:
            for i in free:
                targets[i] = weights[i] * per_weight
            break
        for i in full:
            targets[i] = float(caps[i])
            left -= caps[i]
        free -= full
    return targets


def split_quotas(quotas: np.ndarray, n_shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard: rows are shards, columns sources, column sums the quotas."""
    if n_shards == 1:
        return quotas[None, :]
    left = n_shards // 2
    total = int(quotas.sum())
    taken = rng.multivariate_hypergeometric(quotas, total * left // n_shards, method="marginals")
    return np.vstack([split_quotas(taken, left, rng), split_quotas(quotas - taken, n_shards - left, rng)])


def nearest_sum(sizes: list[int], wanted: int, steps: int = 100_000) -> list[int]:
    """Positions of the sizes whose sum comes nearest to ``wanted``; sizes are rounded to ``wanted / steps``.

    Bit i of ``reached`` says whether some of the sizes so far add up to i.
    """
    unit = max(1, wanted // steps)
    scaled, goal = [round(s / unit) for s in sizes], round(wanted / unit)
    reached, before = 1, []
    for s in scaled:
        before.append(reached)
        reached |= (reached << s) & ((1 << 2 * goal + 1) - 1)
    below, above = (reached & ((1 << goal + 1) - 1)).bit_length() - 1, reached >> goal
    more = (above & -above).bit_length() - 1  # -1 when nothing above is reached
    at = goal + more if 0 <= more < goal - below else below
    chosen = []
    for i in range(len(scaled) - 1, -1, -1):
        if not before[i] >> at & 1:
            chosen.append(i)
            at -= scaled[i]
    return chosen


def _partial_pass(sizes: np.ndarray, order: np.ndarray, wanted: float, last: int = 40) -> list[int]:
    """Blocks that add up to ``wanted`` as nearly as they can.

    They are taken in permuted order as long as they fit, but for the ``last`` ones, which are chosen by size.
    """
    chosen, left = [], wanted
    for b in order[:-last].tolist():
        if sizes[b] <= left:
            chosen.append(b)
            left -= sizes[b]
    rest = order[-last:].tolist()
    return chosen + [rest[i] for i in nearest_sum([int(sizes[b]) for b in rest], round(left))]


def plan_mix(
    docs: DataFrame,
    weights: dict[str | None, float] | tuple[float, ...] = (1, 2, 3),
    n_shards: int = 24,
    max_repeats: int = 3,
    total_blocks: int = 1 << 15,
    least_blocks: int = 64,
    seed: int = 17,
) -> DataFrame:
    """One row for each block of each source: the shards that take it (once for each repeat).

    ``weights`` are given by source, or as a cycle over the sources in code-point order with null last. Blocks
    go to sources by size, ``total_blocks`` in all besides up to ``least_blocks`` for each source. Very many sources
    share another ``total_blocks`` instead, with one each at least. That table, not the documents, is what the driver
    sees.
    """
    spark = docs.sparkSession
    rows = materialize(
        docs.select(F.col("source").alias("mix_source"), word_count(text_of()).alias("size"), _pick(seed).alias("pick")), "mix-sizes"
    )
    found = rows.groupBy("mix_source").agg(F.sum("size").alias("size")).collect()
    found = sorted(found, key=lambda r: (r.mix_source is None, r.mix_source or ""))
    names, sizes = [r.mix_source for r in found], [int(r["size"]) for r in found]
    shares = [weights[n] for n in names] if isinstance(weights, dict) else [weights[i % len(weights)] for i in range(len(names))]
    targets = source_targets(sizes, shares, max_repeats)
    total = max(1, sum(sizes))
    least = min(least_blocks, max(1, total_blocks // max(1, len(sizes))))
    n_blocks = [least + total_blocks * s // total for s in sizes]

    kinds = spark.createDataFrame([(i, n, b) for i, (n, b) in enumerate(zip(names, n_blocks))], "source_no int, name string, n_blocks long")
    blocks = (
        rows.join(F.broadcast(kinds), rows.mix_source.eqNullSafe(kinds.name))
        .groupBy("source_no", F.pmod("pick", "n_blocks").alias("block"))
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    filled: dict[int, dict[int, int]] = defaultdict(dict)
    for r in blocks:
        filled[r.source_no][r.block] = r["size"]
    rng = np.random.default_rng(seed)
    sequences = []
    for i in range(len(names)):
        numbers = sorted(filled[i])
        amount = np.array([filled[i][b] for b in numbers], dtype=np.int64)
        order = rng.permutation(len(numbers))
        passes = int(targets[i] // sizes[i]) if sizes[i] else 0
        draws = list(order) * passes + _partial_pass(amount, order, targets[i] - passes * sizes[i])
        sequences.append([numbers[b] for b in draws])
    per_shard = split_quotas(np.array([len(s) for s in sequences], dtype=np.int64), n_shards, rng) if names else np.zeros((n_shards, 0), int)
    plan = []
    for i, sequence in enumerate(sequences):
        takers: dict[int, list[int]] = {b: [] for b in filled[i]}
        for b, shard in zip(sequence, np.repeat(np.arange(n_shards), per_shard[:, i]).tolist()):
            takers[b].append(shard)
        plan += [(names[i], sizes[i], targets[i], n_blocks[i], b, shards) for b, shards in takers.items()]
    return spark.createDataFrame(plan, PLAN)


def _pick(seed: int):
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _own_names(docs: DataFrame, *names: str) -> list[str]:
    """``names`` with a prefix that no column of ``docs`` has."""
    prefix = "_"
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix += "_"
    return [prefix + n for n in names]


def assign_shards(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """The documents with ``mix``: a struct of ``source_size``, ``target`` and ``shards``, one for each copy taken.

    The plan is broadcast unless it is large; ``plan_mix`` bounds its rows. A column of the documents named ``mix`` is
    replaced.
    """
    source, block, n, at = _own_names(docs, "source", "block", "n", "at")
    blocks = plan.select(F.col("mix_source").alias(source), F.col("block").alias(block), F.struct("source_size", "target", "shards").alias("mix"))
    counts = plan.select(F.col("mix_source").alias(source), F.col("n_blocks").alias(n)).distinct()
    keyed = docs.drop("mix").join(small_side(counts), docs["source"].eqNullSafe(counts[source])).drop(source)
    keyed = keyed.withColumn(at, F.pmod(_pick(seed), n)).drop(n)
    joined = keyed.join(small_side(blocks), keyed["source"].eqNullSafe(blocks[source]) & (keyed[at] == blocks[block]))
    return joined.drop(source, block, at)


def mixed_documents(docs: DataFrame, seed: int = 17, shard_words: int = 8_000_000, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each copy taken, one shuffled partition for each shard.

    A shard gets about ``shard_words`` words; some 50 MB of text are read back in one piece without taking much memory.
    Null sources form a source of their own; documents without words are taken with their block. An empty
    table gives an empty mix.
    """
    words = docs.agg(F.sum(word_count(text_of()))).first()[0] or 0
    n_shards = max(docs.sparkSession.sparkContext.defaultParallelism, -(-words // shard_words))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    copy, shard = _own_names(docs, "copy", "shard")
    taken = assign_shards(docs, plan_mix(docs, n_shards=n_shards, seed=seed, **options), seed)
    copies = taken.select(*columns, F.posexplode("mix.shards").alias(copy, shard))
    # Partition numbers are shard numbers; a hash of them would put several shards into one task and none into others.
    in_shards = copies.repartitionById(n_shards, F.col(shard))
    return in_shards.sortWithinPartitions(F.xxhash64(F.lit(seed + 1), copy, "doc_id", "text")).select(*columns)

"""Splits documents into shards of near equal bytes with a k-d tree.

Every document is a point whose coordinates are its metadata, scaled to
[0, 1): numbers by their range, other values by hash.  A tree node is split at
the weighted median of its widest coordinate, where the weight is a document's
size, until every leaf holds about the target number of bytes.  The medians
come from histograms that Spark sums over all documents: each pass narrows the
bin that holds the median, so the driver sees a fixed number of bins for each
node and never a document.

Ties in a coordinate are ordered by the text's hash, so copies of a text stay
together, except copies that weigh more than a hundredth of a shard: those are
ordered by id and may be divided.

Defined cases: a null text has size 1; null metadata counts as a value of its
own; repeated rows are placed one by one; an empty table gives no rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.llm.tables import written

BINS = 1024
#: A median is narrowed until the bin that holds it weighs less than this share of its node.
TOLERANCE = 0.0005
#: Documents numbered by one task.
ROWS_PER_SLICE = 100_000
COORDINATE_BITS, TIE_BITS = 24, 36


def size_of(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _unit(value: Column) -> Column:
    """A value's hash as a number in [0, 1)."""
    return F.pmod(F.xxhash64(value), F.lit(2**40)) / F.lit(float(2**40))


def _points(docs: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """A row for each document without its text: size, checksum and one sort key for each dimension."""
    base = docs.select("doc_id", size_of(F.col("text")).alias("size"),
                       F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
                       F.xxhash64("text").alias("text_hash"), *(F.col(d).alias(f"dim_{i}") for i, d in enumerate(dimensions)))
    base = written(base, "points")
    numbers = [f"dim_{i}" for i in range(len(dimensions)) if isinstance(base.schema[f"dim_{i}"].dataType, T.NumericType)]
    row = base.agg(F.sum("size").alias("bytes"), *(f(d).alias(f"{d}_{n}") for d in numbers for n, f in (("low", F.min), ("high", F.max)))).first()
    heavy = (base.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
             .where(F.col("bytes") > (row["bytes"] or 0) / (100 * shards)).select("text_hash", F.lit(True).alias("heavy")))
    base = base.join(F.broadcast(heavy), "text_hash", "left")  # at most 100 * shards texts
    tie = F.when(F.col("heavy"), _unit(F.struct("doc_id", "text_hash"))).otherwise(_unit(F.col("text_hash")))

    def coordinate(d: str) -> Column:
        if d not in numbers or row[f"{d}_low"] is None:
            return _unit(F.col(d))
        low, high = float(row[f"{d}_low"]), float(row[f"{d}_high"])
        # A logarithm spreads lengths, which differ by orders of magnitude.
        return F.coalesce(F.log1p(F.col(d) - low) / F.lit(max(math.log1p(high - low), 1e-9) * 1.0000001), F.lit(0.0))

    keys = [(F.floor(coordinate(f"dim_{i}") * 2**COORDINATE_BITS).cast("long") * 2**TIE_BITS
             + F.floor(tie * 2**TIE_BITS).cast("long")).alias(f"key_{i}") for i in range(len(dimensions))]
    return base.select("doc_id", "size", "text_crc32", *keys)


def _medians(points: DataFrame, node: Column, wanted: dict[int, tuple[int, float]]) -> dict[int, int]:
    """For each node, the key below which the wanted share of its bytes lies; ``wanted`` gives dimension and share."""
    span = 2 ** (COORDINATE_BITS + TIE_BITS)
    search = {n: (0, span, 0) for n in wanted}  # lower end, width, bytes below the lower end
    cuts, total = {}, {}
    while search:
        def per_node(value) -> Column:
            return reduce(lambda c, n: c.when(node == n, value(n)), search, F)
        key = per_node(lambda n: F.col(f"key_{wanted[n][0]}"))
        low, width = per_node(lambda n: F.lit(search[n][0])), per_node(lambda n: F.lit(max(1, search[n][1] // BINS)))
        high = per_node(lambda n: F.lit(search[n][0] + search[n][1]))
        bins = (points.where(node.isin(*search)).select(node.alias("node"), key.alias("key"), low.alias("low"), width.alias("width"), high.alias("high"), "size")
                .where("key >= low and key < high")
                .groupBy("node", F.expr("int((key - low) div width)").alias("bin"))
                .agg(F.sum("size").alias("bytes")).collect())
        for n in [*search]:
            low_, span_, below = search.pop(n)
            width_ = max(1, span_ // BINS)
            mine = sorted((b["bin"], b["bytes"]) for b in bins if b["node"] == n)
            total.setdefault(n, sum(b for _, b in mine))
            goal = wanted[n][1] * total[n]
            for bin_, weight in mine:
                if below + weight >= goal:
                    break
                below += weight
            if width_ == 1 or weight <= TOLERANCE * total[n]:
                nearer = goal - below > below + weight - goal
                cuts[n] = low_ + (bin_ + nearer) * width_
            else:
                search[n] = (low_ + bin_ * width_, width_, below)
    return cuts


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
              dimensions: tuple[str, ...] = ("n_chars", "lang")) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (a number from 0 without gaps) of every document.

    Give the number of shards or the bytes that a shard should hold.
    """
    if shards is None:
        total = docs.agg(F.sum(size_of(F.col("text")))).first()[0] or 0
        shards = max(1, round(total / target_bytes))
    points = written(_points(docs, list(dimensions), shards), "keyed-points")
    node, leaves = F.lit(0), {0: (0, shards)}  # node: first shard and number of shards below it
    count = 1
    while any(n > 1 for _, n in leaves.values()):
        split = {k: v for k, v in leaves.items() if v[1] > 1}
        spread = points.where(node.isin(*split)).groupBy(node.alias("node")).agg(
            *((F.max(f"key_{i}") - F.min(f"key_{i}")).alias(str(i)) for i in range(len(dimensions)))).collect()
        if not spread:
            break
        widest = {r["node"]: max(range(len(dimensions)), key=lambda i: (r[str(i)], -i)) for r in spread}
        cuts = _medians(points, node, {k: (d, (split[k][1] // 2) / split[k][1]) for k, d in widest.items()})
        deeper = F
        for k, cut in cuts.items():
            first, n = leaves.pop(k)
            leaves |= {count: (first, n // 2), count + 1: (first + n // 2, n - n // 2)}
            deeper = deeper.when((node == k) & (F.col(f"key_{widest[k]}") < cut), count).when(node == k, count + 1)
            count += 2
        for k in set(split) - set(cuts):  # a node without documents
            leaves[k] = (leaves[k][0], 1)
        points = points.withColumn("node", deeper.otherwise(node))
        node = F.col("node")
    shard = reduce(lambda c, k: c.when(node == k, leaves[k][0]), leaves, F).cast("int")
    return _numbered(points.select("doc_id", "size", "text_crc32", shard.alias("shard")), points.count())


def _numbered(placed: DataFrame, rows: int) -> DataFrame:
    """Number each shard's rows from 0: within slices of bounded size, after the rows of earlier slices."""
    slices = max(1, rows // ROWS_PER_SLICE)
    placed = placed.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slices)).cast("int"))
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - F.col("count")
    offsets = placed.groupBy("shard", "slice").count().select("shard", "slice", before.alias("before"))
    order = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(order)).join(offsets, ["shard", "slice"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).cast("long").alias("slot")))

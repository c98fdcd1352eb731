"""Groups documents whose word shingles are at least 80 % alike.

Exactly equal shingle sets form one class, and only classes are compared.
Shingles are put in one global order, frequent ones last.  Two sets that are
alike must then agree early in that order, so only a prefix of each set is
indexed.  A rare shingle is an index key by itself.  Frequent shingles are
keys in pairs of neighbours, taken from a prefix twice as long: sets that
share no rare key always share such a pair, because each set holds too few
shingles of its own to come between all of the shared ones.

A set whose rarest shingles are mostly its own cannot be like any other and goes
first.  Keys join the other classes into candidate groups.  Each group's sets are then compared
exactly; a class is compared only with those not yet linked to its component,
so a large group of near copies does not cost all of its pairs.  Groups too
large for one task are divided into blocks, and every pair of blocks is
compared.

Which shingles are frequent decides speed, never results.  They are those that
several different documents of one batch share, summed over all batches, up to
``FREQUENT`` of them.

Words are separated by ASCII white space, with ASCII letters in lower case;
fewer than ``size`` words form one shingle.  Defined cases: an empty table gives an empty result; a null or empty
text has no shingles and is linked with nothing; repeated rows are exact
copies; a document without an id belongs to the group of its exact copies, if
they have ids, and to none otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.components import components
from ledgerkit.llm.tables import written
from ledgerkit.llm.word_windows import Rolling, WordHashes, mix

#: Frequent shingles that every task holds: 8 bytes each.
FREQUENT = 200_000
#: Different sets of a batch that make a shingle frequent there.
SHARED_IN_BATCH = 4
#: Shingles of a group that one task compares; two such blocks meet in a task.
BLOCK = 3_000_000
#: Size of the bitmap of ids: 16 MB.
ID_BITS = 1 << 27


class Shingler:
    def __init__(self, size: int):
        self.size, self.hashes, self.rolling = size, WordHashes(), Rolling()

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for text in texts:
            words = (text.as_py() or b"").lower().split()
            yield np.unique(self.rolling.windows(self.hashes.of(words), min(self.size, max(1, len(words)))))


def set_id(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)]))[0].astype(np.int64))


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Each document's set id and size; a batch's first row also lists the shingles frequent in it."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        for batch in batches:
            sets = [*shingler.sets(batch.column("text"))]
            ids = [set_id(s) if len(s) else None for s in sets]
            different = [*dict(zip(ids, sets)).values()]
            values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *different]), return_counts=True)
            often = counts >= SHARED_IN_BATCH
            listed = [[{"shingle": s, "sets": n} for s, n in zip(values[often].view(np.int64).tolist(), counts[often].tolist())]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array([*map(len, sets)], pa.int64()),
                 pa.array((listed + [None] * len(sets))[:len(sets)], pa.list_(pa.struct([("shingle", pa.int64()), ("sets", pa.int64())])))],
                names=["doc_id", "set", "n_shingles", "frequent"])

    return docs.mapInArrow(profile, "doc_id bigint, set bigint, n_shingles bigint, frequent array<struct<shingle: bigint, sets: bigint>>")


#: What a key is for: counting shared shingles, linking, or both.
COUNT, LINK = 1, 2


def index_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a set and what each is for; ``frequent`` is sorted.

    Two alike sets share at least one shingle of their prefixes, and at least
    n + 1 if both prefixes are n longer; ``shared_keys`` says how many a set
    must share to be like any other.
    """
    own = len(shingles) * (100 - percent) // 100  # shingles that the other set may lack
    often = np.zeros(len(shingles), bool)
    if len(frequent):
        often = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
    order = np.concatenate([shingles[~often], shingles[often]])
    rare = len(order) - int(often.sum())
    single = order[:own + own // 2 + 1]
    pairs = order[rare:2 * len(shingles) * (100 - percent) // 100 + 2]
    use = np.full(len(single), COUNT, np.int8)
    use[:min(own + 1, rare)] |= LINK
    return np.concatenate([single, mix(pairs[:-1] ^ mix(pairs[1:]))]), np.append(use, np.full(max(0, len(pairs) - 1), LINK, np.int8))


def shared_keys(n: int, percent: int) -> int:
    """How many counted keys of a set of ``n`` shingles any alike set shares; the other may be smaller."""
    return -(-n * percent // 100) * (100 - percent) // 100 // 2 + 1


def _candidates(docs: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """Links between sets that share a key, among those that share enough keys to be like any other."""
    held = docs.sparkSession.sparkContext.broadcast(frequent)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        for batch in batches:
            sets = {set_id(s): s for s in shingler.sets(batch.column("text")) if len(s)}
            found = [index_keys(s, held.value, percent) for s in sets.values()]
            lengths = [len(k) for k, _ in found]
            need = np.array([shared_keys(len(s), percent) for s in sets.values()], np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in found)]).view(np.int64)),
                 pa.array(np.repeat(np.array([*sets], np.int64), lengths)), pa.array(np.repeat(need, lengths)),
                 pa.array(np.concatenate([np.zeros(0, np.int8), *(u for _, u in found)]))], names=["key", "a", "need", "use"])

    rows = docs.select("text").mapInArrow(keys, "key bigint, a bigint, need int, use tinyint")
    by_key, by_set = Window.partitionBy("key"), Window.partitionBy("a")
    shared = rows.withColumn("shared", F.min("a").over(by_key) != F.max("a").over(by_key)).where("shared").drop("shared").distinct()
    counted = F.sum(F.col("use").bitwiseAND(COUNT)).over(by_set)
    able = shared.withColumn("counted", counted).where("counted >= need").where(F.col("use") >= LINK).select("key", "a")
    return able.withColumn("b", F.min("a").over(by_key)).where("a != b").select("a", "b").distinct()


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several runs, one run after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets exactly as all links would.

    Starts from one set, links every remaining set that is alike, and goes on
    from those; a set leaves the rest as soon as it is linked.  Shingles are
    ordered by how many of these sets hold them.  Alike sets share one of
    their first in that order, so a set is compared only with the holders of
    its own first shingles, not with the whole group.
    """
    sizes = np.array([*map(len, sets)])
    starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(counts), np.int32)
    place[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.int32)
    offsets = owner.astype(np.int64) * len(counts)
    tokens = (np.sort(offsets + place[tokens]) - offsets).astype(np.int32)  # each set's rarest shingles first
    early = sizes - (percent * sizes + 99) // 100 + 1
    first = _runs(starts, early)
    first = first[np.argsort(tokens[first], kind="stable")]
    keys, holders = tokens[first], owner[first]

    member, left = np.zeros(len(counts), bool), np.ones(len(sets), bool)
    links, todo, alive, next_start = [], [], len(sets), 0
    while alive:
        if not todo:
            next_start += int(np.argmax(left[next_start:]))
            todo.append(next_start)
            left[next_start] = False
            alive -= 1
        one = todo.pop()
        mine = tokens[starts[one]:starts[one] + sizes[one]]
        begin, end = (np.searchsorted(keys, mine[:early[one]], side) for side in ("left", "right"))
        near = np.zeros(len(sets), bool)
        near[holders[_runs(begin, end - begin)]] = True
        near = np.flatnonzero(near & left)
        near = near[100 * np.minimum(sizes[near], sizes[one]) >= percent * np.maximum(sizes[near], sizes[one])]
        if not len(near):
            continue
        member[mine] = True
        shared = member[tokens[_runs(starts[near], sizes[near])]]
        member[mine] = False
        common = np.add.reduceat(shared, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
        alike = near[100 * common >= percent * (sizes[near] + sizes[one] - common)]
        if len(alike):
            left[alike] = False
            alive -= len(alike)
            todo += alike.tolist()
            links += [(int(ids[one]), int(ids[other])) for other in alike]
            if 2 * np.count_nonzero(kept := left[holders]) < len(holders):
                keys, holders = keys[kept], holders[kept]
    return links


def _held_by(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose id is not in ``groups``; none that is goes missing.

    A bitmap of hashed ids, of at most ``ID_BITS``, tells them apart, so that texts which
    a join would drop are not shuffled for it.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    maps = groups.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toPandas()
    bits = np.zeros((ID_BITS // 32768 + 2, 4096), np.uint8)
    for bucket, part in zip(maps["bucket"], maps["bits"]):
        bits[bucket] = np.frombuffer(part, np.uint8)
    held = docs.sparkSession.sparkContext.broadcast(bits)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, position = (batch.column(c).to_numpy() for c in ("bucket", "position"))
            found = held.value[bucket, position >> 3] >> (position & 7).astype(np.uint8) & 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(found.astype(bool)))

    rows = docs.select("doc_id", "text", F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("position"))
    return rows.mapInArrow(keep, "doc_id bigint, text binary")


def _links(docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Exact links within candidate groups; ``groups`` has doc_id, set, component and blocks."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        for batch in batches:
            sets = [*shingler.sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("component"), batch.column("blocks"), batch.column("set"),
                                              pa.array([s.tobytes() if len(s) and set_id(s) == i else None for s, i in
                                                        zip(sets, batch.column("set").to_pylist())], pa.binary())],
                                             names=["component", "blocks", "set", "shingles"])

    def compare(group: pa.Table) -> pa.Table:
        sets = dict(zip(group.column("set").to_pylist(), group.column("shingles").to_pylist()))
        links = link_sets(np.array([*sets]), [np.frombuffer(s, np.uint64) for s in sets.values()], percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    rows = _held_by(docs, groups).join(groups, "doc_id").select("component", "blocks", "set", "text").mapInArrow(
        gather, "component bigint, blocks int, set bigint, shingles binary").where("shingles is not null")
    own = F.pmod(F.col("set"), F.col("blocks")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("component", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "set", "shingles")
    return rows.groupBy("component", "first", "second").applyInArrow(compare, "a bigint, b bigint")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id among the documents linked with it."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    profiles = written(_profiles(texts, size), "profiles")
    frequent = (profiles.select(F.explode("frequent").alias("f")).groupBy("f.shingle").agg(F.sum("f.sets").alias("sets"))
                .orderBy(F.desc("sets"), "shingle").limit(FREQUENT).select("shingle").toPandas()["shingle"])
    frequent = np.sort(frequent.to_numpy(np.int64).view(np.uint64))

    candidates = components(_candidates(texts, frequent, size, percent))
    classes = profiles.where("set is not null and doc_id is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = classes.join(candidates.withColumnRenamed("node", "set"), "set")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    groups = written(members.join(blocks, "component").select("doc_id", "set", "component", "blocks"), "groups")

    linked = components(_links(texts, groups, size, percent)).withColumnRenamed("node", "set")
    whole = F.coalesce("component", "set")
    named = (classes.join(linked, "set", "left").withColumn("whole", whole))
    least = named.groupBy("whole").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "whole").select("set", "component_id")
    return (profiles.select("doc_id", "set", "n_shingles").join(named, "set", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))

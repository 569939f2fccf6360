"""Near duplicates: all texts whose five-word shingle sets are at least 0.8 alike.

Put the shingles of all sets into one order: two sets that alike share a shingle
among the first fifth of each. That holds in any order, so a pair has to pass the
test in several orders before the whole sets are compared. Shingles that many texts use come last in
every order; a line that a third of the corpus shares then brings no pairs together.

1. Texts with equal sets become one class, so copies are never paired.
2. The first shingles of each class meet by hash in bucket-sized arrays; only
   shingles of two or more classes go on.
3. Each class is compared with one hub for every shingle it shares: first the class
   with the fewest first shingles of its own, as the text that others were edited
   from has. In a large group of near copies, that links nearly all with a few
   comparisons each. Shingles whose classes are still in different components get
   another hub.
4. Two classes of different components that were compared with the same hub are
   alike enough only if they differ from the hub in some of the same shingles. They
   meet by those, first by what the hub lacks and then by what they lack. Edits made
   independently add different shingles, so a large group of near copies hardly pairs up again.
5. Pairs of different components that share a shingle but no hub are all compared,
   so no link between components is lost.

Two classes share no more first shingles than either has in common with any class, and
beyond those no more than the rest of one set. Pairs for which that is too little are never made.

A text with fewer than five words is one shingle. NULL, empty and blank texts have
none, link with nothing and keep their own id. Rows without an id link with nothing
but equal sets. Repeated rows link as copies. An empty table gives an empty result; only the
id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.tables import read_documents, settle, small_batches
from churnlens.llm.words import HashTable, mix, split_words

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
ORDERS = 2
FREQUENT_SHINGLES = 1 << 17
HUB_ROUNDS = 2
_GROUP_SHINGLES = 1_000_000
_SLICE_BYTES = 1 << 18


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield ``(first row, sorted distinct shingle hashes of each text)`` per slice."""
    for row, words in split_words(texts, lower=True, size=_SLICE_BYTES):
        hashes, begin = words.windows(SHINGLE_WORDS)
        edges = np.searchsorted(begin, words.first)
        sets = []
        for i in range(len(words.first) - 1):
            low, high = words.first[i], words.first[i + 1]
            if edges[i] == edges[i + 1] and low < high:  # fewer words than a shingle
                short = words.hashes[low:high]
                sets.append(mix(np.array([np.bitwise_xor.reduce(mix(short + np.arange(len(short), dtype=np.uint64)))]), len(short)))
                continue
            own = np.sort(hashes[edges[i]:edges[i + 1]])
            keep = np.ones(len(own), dtype=bool)
            keep[1:] = own[1:] != own[:-1]
            sets.append(own[keep])
        yield row, sets


def _set_key(shingles: np.ndarray) -> int:
    """One 64-bit key for a set: equal sets have equal keys."""
    return int(mix(mix(shingles).sum(keepdims=True, dtype=np.uint64), len(shingles))[0].view(np.int64))


def _distinct_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, np.ndarray]]:
    """Different sets of the first column by key, in groups of about a million shingles, however small the batches are."""
    found: dict[int, np.ndarray] = {}
    size = 0
    for _, sets in (some for batch in batches for some in shingle_sets(batch.column(0))):
        found.update((_set_key(s), s) for s in sets if len(s))
        size += sum(map(len, sets))
        if size >= _GROUP_SHINGLES:
            yield found
            found, size = {}, 0
    if found:
        yield found


def _first_count(size: int) -> int:
    """How many first shingles hold one in common with any set that is alike enough."""
    return size - -(-size * LEAST_PERCENT // 100) + 1


def _least_shared(size_a: int, size_b: int) -> int:
    """How many first shingles two sets of these sizes share at least if they are alike enough.

    The rest of the smaller-ranked beginning's set can add no more than its own size.
    """
    overlap = -(-LEAST_PERCENT * (size_a + size_b) // (100 + LEAST_PERCENT))
    rest = max(size - _first_count(size) for size in (size_a, size_b))
    return max(1, overlap - rest)


class Order:
    """Ranks shingles: rarest group first, hashed within a group; another salt is another order."""

    def __init__(self, frequent: HashTable, salt: int) -> None:
        self.frequent, self.salt = frequent, salt

    def ranks(self, shingles: np.ndarray) -> np.ndarray:
        group = self.frequent.look_up(shingles).astype(np.uint64)
        return group << np.uint64(58) | mix(shingles, self.salt) >> np.uint64(6)

    def first(self, sets: list[np.ndarray]) -> list[np.ndarray]:
        ranks = self.ranks(np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64))
        at, found = 0, []
        for s in sets:
            own = ranks[at:at + len(s)]
            at += len(s)
            count = _first_count(len(s)) if len(s) else 0
            found.append(np.partition(own, count - 1)[:count] if count < len(s) else own)
        return found


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: id, set size and key."""
    for batch in batches:
        for row, sets in shingle_sets(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())], ["id", "n_shingles", "key"])


def _often_used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that three or more different sets of a group hold, with their number."""
    for found in _distinct_sets(batches):
        together = np.sort(np.concatenate(list(found.values())))
        starts = np.flatnonzero(np.concatenate([[True], together[1:] != together[:-1]]))
        uses = np.diff(np.append(starts, len(together)))
        some = uses >= 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(together[starts[some]].view(np.int64)), pa.array(uses[some])], ["shingle", "uses"])


def frequent_shingles(texts: DataFrame) -> HashTable:
    """The most used shingles with the logarithm of their uses. Only the orders depend on it, never a result."""
    counts = texts.mapInArrow(_often_used, "shingle long, uses long").groupBy("shingle").agg(F.sum("uses").alias("uses"))
    top = counts.orderBy(F.desc("uses"), "shingle").limit(FREQUENT_SHINGLES).toArrow()
    return HashTable(top["shingle"].to_numpy().view(np.uint64), np.log2(top["uses"].to_numpy()).astype(np.uint8))


def shared_shingles(texts: DataFrame, order: Order, buckets: int) -> DataFrame:
    """(``shingle``, ``key``, ``weight``) for first shingles that sets with different keys share.

    Arrays travel instead of rows: one pair of arrays per group of sets and bucket.
    Among shingles of a bucket that the same sets share, one stands for all; ``weight`` is their number.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _distinct_sets(batches):
            first = order.first(list(found.values()))
            keys = np.repeat(np.array(list(found), dtype=np.int64), [len(f) for f in first])
            shingles = np.concatenate(first)
            bucket = (shingles % np.uint64(buckets)).astype(np.int64)
            at = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[at], np.arange(buckets + 1))
            used = np.flatnonzero(np.diff(ends))
            parts = [at[ends[b]:ends[b + 1]] for b in used]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array([shingles[p].tobytes() for p in parts], pa.binary()),
                 pa.array([keys[p].tobytes() for p in parts], pa.binary())], ["bucket", "shingles", "keys"])

    def meet(table: pa.Table) -> pa.Table:
        shingles = np.frombuffer(b"".join(table["shingles"].to_pylist()), dtype=np.int64)
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), dtype=np.int64)
        at = np.lexsort((keys, shingles))
        shingles, keys = shingles[at], keys[at]
        once = np.ones(len(at), dtype=bool)
        once[1:] = (shingles[1:] != shingles[:-1]) | (keys[1:] != keys[:-1])
        shingles, keys = shingles[once], keys[once]
        starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        holders = np.diff(np.append(starts, len(shingles)))
        together = np.add.reduceat(mix(keys.view(np.uint64)), starts)
        _, kept, alike = np.unique(np.where(holders > 1, together, 0), return_index=True, return_counts=True)
        weight = np.zeros(len(starts), dtype=np.int64)
        weight[kept] = alike
        weight = np.repeat(np.where(holders > 1, weight, 0), holders)
        rows = weight > 0
        return pa.table({"shingle": shingles[rows], "key": keys[rows], "weight": weight[rows]})

    dealt = texts.mapInArrow(deal, "bucket int, shingles binary, keys binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "shingle long, key long, weight long")


def _edits_needed(changed: int, linked: bool, size: int, hub_size: int) -> tuple[int, int]:
    """How many first differences of a set from its hub hold one in common with any set that must meet it.

    That is a set of another component which is alike enough. The first number is enough if
    that set isn't linked with the hub and so differs from it more; the second one is enough for all.
    If this set is linked with the hub, the other one is not.
    """
    alone = -(-(changed * (100 + LEAST_PERCENT) + (size - hub_size) * (100 - LEAST_PERCENT)) // (2 * (100 + LEAST_PERCENT)))
    return alone, alone if linked else size * (100 - LEAST_PERCENT) // LEAST_PERCENT + 1


def _named(docs: DataFrame, others: DataFrame, column: str) -> DataFrame:
    """The ``docs`` whose id stands in ``column`` of ``others``, so that no other text is moved."""
    return docs.join(others.select(F.col(column).alias("id")).distinct(), "id", "left_semi")


def compared_pairs(pairs: DataFrame, docs: DataFrame, orders: list[Order], with_hubs: bool) -> DataFrame:
    """Which ``pairs`` (``a``, ``b``, ``key_a``, ``key_b``) of ids have texts that are alike enough.

    ``with_hubs`` also returns the others, how many shingles only one of the two has (``changed``)
    and, for either text with the other as its hub, the first of these that it needs (``edits``) and
    how many it needs to meet texts that aren't linked with the hub (``alone``).
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A text stands in many pairs of a batch but is cut into shingles once.
            keys = [batch.column(c).to_numpy() for c in (2, 3)]
            both, at, back = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            texts = pa.concat_arrays([batch.column(4), batch.column(5)]).take(pa.array(at))
            sets, firsts = [], [[] for _ in orders]
            for _, some in shingle_sets(texts):
                sets.extend(some)
                for order, first in zip(orders, firsts):
                    first.extend(order.first(some))
            # An id can name several texts; the keys tell which one is meant.
            meant = [len(s) > 0 and _set_key(s) == key for s, key in zip(sets, both)]
            rows, found = [], []
            for i, (x, y) in enumerate(zip(back[:len(batch)], back[len(batch):])):
                if not (meant[x] and meant[y]):
                    continue
                a, b = sets[x], sets[y]
                least = _least_shared(len(a), len(b))
                close = all(len(np.intersect1d(f[x], f[y], assume_unique=True)) >= least for f in firsts)
                if not (close or with_hubs):
                    continue
                shared = np.intersect1d(a, b, assume_unique=True)
                linked = close and 100 * len(shared) >= LEAST_PERCENT * (len(a) + len(b) - len(shared))
                if with_hubs:
                    own = [np.sort(orders[0].ranks(np.setdiff1d(s, shared, assume_unique=True))).view(np.int64) for s in (a, b)]
                    changed = len(own[0]) + len(own[1])
                    needed = [_edits_needed(changed, linked, len(s), len(hub)) for s, hub in ((a, b), (b, a))]
                    found.append((linked, changed, *(alone for alone, _ in needed),
                                  *(np.concatenate(e)[:n] for e, (_, n) in zip((own, own[::-1]), needed))))
                    rows.append(i)
                elif linked:
                    found.append((True, *[None] * 5))
                    rows.append(i)
            types = [pa.bool_(), *[pa.int64()] * 3, *[pa.list_(pa.int64())] * 2]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["a", "b", "key_a", "key_b"]).take(pa.array(rows, pa.int64())).columns,
                 *(pa.array([f[c] for f in found], t) for c, t in enumerate(types))],
                ["a", "b", "key_a", "key_b", "linked", "changed", "alone_a", "alone_b", "edits_a", "edits_b"])

    id_type = docs.schema["id"].dataType.simpleString()
    with_a = pairs.join(docs.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(_named(docs, pairs, "b").select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "key_a", "key_b", "text_a", "text_b").mapInArrow(
        compare, f"a {id_type}, b {id_type}, key_a long, key_b long, linked boolean, "
                 "changed long, alone_a long, alone_b long, edits_a array<long>, edits_b array<long>")


def _renamed(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` as the other side of a join on ``keys``."""
    return rows.withColumnsRenamed({c: "b" if c == "id" else f"{c}_b" for c in rows.columns if c not in keys})


def _rest(n: str) -> Column:
    """How many shingles a set of size ``n`` has besides its first ones."""
    return F.ceil(F.col(n) * LEAST_PERCENT / 100) - 1


def _overlap() -> Column:
    """How many shingles two joined rows share at least if they are alike enough."""
    return F.ceil(LEAST_PERCENT * (F.col("n") + F.col("n_b")) / (100 + LEAST_PERCENT))


def _may_link() -> Column:
    """Whether two joined rows lie in different components and can share enough.

    Beyond the first shingles that both hold, they share at most the rest of the set
    whose first shingles end earlier; that can be either.
    """
    alike = (F.col("n") * 100 >= F.col("n_b") * LEAST_PERCENT) & (F.col("n_b") * 100 >= F.col("n") * LEAST_PERCENT)
    enough = F.least("held", "held_b") + F.greatest(_rest("n"), _rest("n_b")) >= _overlap()
    return alike & enough & (F.col("component") != F.col("component_b"))


def _in_order(pairs: DataFrame) -> DataFrame:
    """Different pairs, each with its smaller id first."""
    low = F.col("id") < F.col("b")
    return pairs.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"),
                        F.when(low, F.col("key")).otherwise(F.col("key_b")).alias("key_a"),
                        F.when(low, F.col("key_b")).otherwise(F.col("key")).alias("key_b")).distinct()


def _pairs_by_edits(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Pairs with a common hub that differ from it in enough of the same shingles.

    At most one of the two is linked with the hub, so one at least needs only the differences that it has ``alone``.
    Those of a large group of edited copies are mostly shingles that nobody else has, and go before any pair is made.
    Of the first shingle that two lists of edits share, its places bound how many they share at all. So among
    differences that the same sets have, the first one stands for all.
    """
    classes = rows.select("key", "id", "n", "held", "component").distinct()
    placed = settle(edits.join(classes, "key"))
    spread = [F.min("component").alias("low"), F.max("component").alias("high")]
    several = settle(placed.groupBy("hub").agg(*spread).where("low < high").select("hub"))
    listed = placed.join(several, "hub").select(
        "hub", *classes.columns, "changed", "alone", F.posexplode("edits").alias("place", "edit"))
    held_by = [F.count("*").alias("holders"), F.bit_xor(F.xxhash64("key")).alias("together")]
    common = listed.groupBy("hub", "edit").agg(
        *spread, *held_by, F.min("place").alias("place"), F.min(F.col("place") - F.col("alone")).alias("beyond")).where(
        "low < high and beyond < 0").groupBy("hub", "holders", "together").agg(F.min_by("edit", "place").alias("edit"))
    met = settle(listed.join(settle(common.select("hub", "edit")), ["hub", "edit"]))
    shared = F.least(F.col("changed") - F.col("place"), F.col("changed_b") - F.col("place_b"))
    apart = F.col("changed") + F.col("changed_b") - 2 * shared
    alike = apart * (100 + LEAST_PERCENT) <= (F.col("n") + F.col("n_b")) * (100 - LEAST_PERCENT)
    return _in_order(met.where("place < alone").join(_renamed(met, "hub", "edit"), ["hub", "edit"]).where(_may_link() & alike))


def _pairs_without_hub(rows: DataFrame) -> DataFrame:
    """Pairs that share enough first shingles, none of them with a hub that both were compared with."""
    common = F.lit(False)
    for known in (c for c in rows.columns if c.startswith("known")):
        common = common | (F.col(known) & F.col(f"{known}_b"))

    # A pair that also shares a shingle with a common hub may fall short here; it meets by its edits.
    return _in_order(rows.join(_renamed(rows, "shingle"), "shingle").where(
        _may_link() & ~common & (F.col("id") < F.col("b"))).groupBy("id", "b", "key", "key_b", "n", "n_b").agg(
        F.sum("weight").alias("shared")).where(F.col("shared") >= _overlap() - F.greatest(_rest("n"), _rest("n_b"))))


def _still_open(rows: DataFrame) -> DataFrame:
    """The rows of shingles that still have more than one component."""
    spread = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return settle(rows.join(spread.where("low < high").select("shingle"), "shingle", "left_semi"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = rows.select("text")
    with small_batches(spark):
        described = settle(rows.mapInArrow(_describe, f"id {id_type}, n_shingles long, key long"))
    classes = settle(described.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.max("n_shingles").alias("n")))
    with small_batches(spark):
        frequent = frequent_shingles(texts)
    orders = [Order(frequent, salt) for salt in range(ORDERS)]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with small_batches(spark):
        met = settle(shared_shingles(texts, orders[0], buckets))
    held = met.groupBy("key").agg(F.sum("weight").alias("held"))
    shared = settle(met.join(classes.where("id is not null").join(held, "key"), "key"))

    open_rows = shared.withColumn("component", F.col("id"))
    links = tried = edits = components = None
    for turn in range(HUB_ROUNDS + 1):
        with_hubs = turn < HUB_ROUNDS
        if with_hubs:
            # First the most central class, then one that the first hub was not compared with.
            place = F.col(f"known{turn - 1}").cast("double") if turn else 1 - (_rest("n") + F.col("held")) / F.col("n")
            hubs = settle(open_rows.groupBy("shingle").agg(F.min(F.struct(
                place.alias("place"), F.xxhash64("id", F.lit(turn)), "id", "key", "n", "held", "component")).alias("hub"))
                .select("shingle", *(f"hub.{c}" for c in ("id", "key", "n", "held", "component"))))
            pairs = _in_order(open_rows.join(_renamed(hubs, "shingle"), "shingle").where(_may_link()))
        else:
            pairs = _pairs_by_edits(open_rows, edits).unionByName(_pairs_without_hub(open_rows)).distinct()
        if tried is not None:
            pairs = pairs.join(tried, pairs.columns, "left_anti")
        pairs = settle(pairs)
        tried = pairs if tried is None else tried.unionByName(pairs)
        with small_batches(spark, 2000, "16m"):
            compared = settle(compared_pairs(pairs, rows, orders[1:], with_hubs))
        if with_hubs:
            seen = [compared.select(F.col(f"key_{x}").alias("key"), F.col(f"key_{y}").alias("hub"), "changed",
                                    F.col(f"alone_{x}").alias("alone"), F.col(f"edits_{x}").alias("edits")) for x, y in ("ab", "ba")]
            seen = seen[0].unionByName(seen[1]).dropDuplicates(["key", "hub"])
            edits = settle(seen if edits is None else edits.unionByName(seen).dropDuplicates(["key", "hub"]))
            of_hub = open_rows.join(hubs.select("shingle", F.col("key").alias("hub")), "shingle").join(
                edits.select("key", "hub", F.lit(True).alias("seen")), ["key", "hub"], "left")
            open_rows = of_hub.withColumn(
                f"known{turn}", F.coalesce("seen", F.col("key") == F.col("hub"))).drop("hub", "seen")
        found = compared.where("linked").select("a", "b")
        if links is None or not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            components = connected_components(links)
        if not with_hubs:
            break
        placed = open_rows.drop("component").join(components.withColumnRenamed("node", "id"), "id", "left") \
            .withColumn("component", F.coalesce("component", "id"))
        open_rows = _still_open(settle(placed))
        if open_rows.isEmpty():
            break

    final = classes.select("key", "id").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "key", F.coalesce("component", "id").alias("component"))
    return described.join(settle(final), "key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of each group of near duplicates, all columns kept."""
    found = near_duplicates(docs, id_col, text_col)
    dropped = settle(found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    return docs.select(row, F.col(id_col).alias("_key")).join(
        dropped, F.col("_key") == F.col("_dropped"), "left_anti").select("_row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(read_documents(spark, data_dir, "doc_id", "text"))

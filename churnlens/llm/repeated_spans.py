"""Remove long passages that occur more than once, by compacting a word graph.

Every run of ``WINDOW`` words is an edge between the runs one word shorter at
its ends. Where a passage repeats, its edges repeat in the same order without a
branch, so they needn't meet one by one: consecutive edges around the same anchor
(the short run of words with the smallest hash inside them) form one path.

1. Each text is cut into paths; a path travels as its anchor, its hash and its place.
2. Paths with equal hashes repeat as a whole. Their places give the repeated spans.
3. A path whose anchor repeats but whose hash doesn't may branch inside. Only
   such paths, and one of each kind they may share edges with, are expanded into single
   edges, which meet by hash.
4. The places of all repeated edges, merged per text, are the words to remove.

Edges are judged on the texts as given, and also repeat inside one text. NULL and
empty texts have no words; texts shorter than a window lose nothing. Rows that share
an id are judged one by one. An empty table gives an empty
result; only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import read_documents, settle
from churnlens.llm.words import Words, mix, range_hashes, split_words

WINDOW = 35
ANCHOR_WORDS = 8


def _sliding_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours, doubling the reach in each step."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def paths(words: Words) -> tuple[np.ndarray, ...]:
    """Paths of a slice of texts: anchor, hash, first window and number of windows, text number."""
    begin = np.arange(max(0, len(words.hashes) - WINDOW + 1))
    owner = words.owner()[begin]
    inside = begin + WINDOW <= words.first[1:][owner]
    if not inside.any():
        return tuple(np.zeros(0, dtype=d) for d in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    starts = np.arange(len(words.hashes) - ANCHOR_WORDS + 1)
    short = range_hashes(words.hashes, starts, starts + ANCHOR_WORDS)
    # Half of the hash, then the place: of equal hashes the leftmost is the anchor.
    half = np.uint64(32)
    smallest = _sliding_smallest(short >> half << half | starts.astype(np.uint64), WINDOW - ANCHOR_WORDS + 1)
    at = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(begin), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    group = np.cumsum(new & inside) - 1
    count = np.bincount(group[inside], minlength=len(first))
    return short[at[first]], range_hashes(words.hashes, first, first + count + WINDOW - 1), first, count, owner[first]


def _repeats(key: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    out = np.zeros(len(key), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _pack(bucket: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket in use, with the bucket's part of every column as bytes."""
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(ends))
    parts = [order[ends[b]:ends[b + 1]] for b in used]
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), *[pa.array([c[p].tobytes() for p in parts], pa.binary()) for c in columns.values()]],
        ["bucket", *columns])


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)


def repeated_paths(texts: DataFrame, buckets: int) -> DataFrame:
    """(``place``, ``start``, ``count``, ``whole``, ``open``) of paths whose anchor repeats.

    ``place`` names a text. With ``whole``, each of the path's windows repeats; with
    ``open``, its windows have to be compared one by one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_numpy()
            for row, words in split_words(batch.column(1)):
                anchor, path, first, count, owner = paths(words)
                if len(anchor):
                    yield _pack((anchor % np.uint64(buckets)).astype(np.int64), buckets, {
                        "anchor": anchor, "path": path, "place": places[row + owner],
                        "start": (first - words.first[owner]).astype(np.int32), "count": count.astype(np.int32)})

    def meet(table: pa.Table) -> pa.Table:
        anchor, path = _column(table, "anchor", np.uint64), _column(table, "path", np.uint64)
        some = np.flatnonzero(_repeats(anchor))
        _, kind, uses = np.unique(mix(anchor[some]) + path[some], return_inverse=True, return_counts=True)
        whole = uses[kind] > 1
        one = np.zeros(len(some), dtype=bool)
        one[np.unique(kind, return_index=True)[1]] = True
        _, group = np.unique(anchor[some], return_inverse=True)
        branches = np.bincount(group, one) > 1
        return pa.table({"place": _column(table, "place", np.int64)[some], "start": _column(table, "start", np.int32)[some],
                         "count": _column(table, "count", np.int32)[some], "whole": whole, "open": one & branches[group]})

    dealt = texts.mapInArrow(cut, "bucket int, anchor binary, path binary, place binary, start binary, count binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "place long, start int, count int, whole boolean, open boolean")


def repeated_edges(texts: DataFrame, buckets: int) -> DataFrame:
    """(``place``, ``start``, ``count``) of windows that repeat, among the listed paths of each text.

    ``texts`` has ``place``, ``text`` and the arrays ``starts`` and ``counts``.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [batch.column(c) for c in (2, 3)]
            for row, words in split_words(batch.column(1)):
                size = len(words.first) - 1
                starts, counts = (l.slice(row, size) for l in lists)
                owner = np.repeat(np.arange(size), starts.value_lengths().to_numpy())
                begin, count = starts.flatten().to_numpy() + words.first[owner], counts.flatten().to_numpy()
                at = np.repeat(begin - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
                text = np.repeat(owner, count)
                edge = range_hashes(words.hashes, at, at + WINDOW)
                if len(edge):
                    yield _pack((edge % np.uint64(buckets)).astype(np.int64), buckets, {
                        "edge": edge, "place": batch.column(0).to_numpy()[row + text],
                        "start": (at - words.first[text]).astype(np.int32)})

    def meet(table: pa.Table) -> pa.Table:
        again = _repeats(_column(table, "edge", np.uint64))
        place, start = _column(table, "place", np.int64)[again], _column(table, "start", np.int32)[again]
        return pa.table({"place": place, "start": start, "count": np.ones(len(place), dtype=np.int32)})

    dealt = texts.mapInArrow(expand, "bucket int, edge binary, place binary, start binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "place long, start int, count int")


def _cover(starts: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a window that begins in one of the given runs."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + counts + WINDOW - 1, size), -1)
    return np.cumsum(change[:-1]) > 0


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, ``n_removed`` and ``kept``, its other words joined by one space."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal rows share a place, and as copies of each other they share the outcome.
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")) \
        .withColumn("place", F.xxhash64("id", "text"))
    found = settle(repeated_paths(texts.select("place", "text"), buckets))

    def by_text(rows: DataFrame) -> DataFrame:
        return rows.groupBy("place").agg(F.collect_list(F.struct("start", "count")).alias("runs")).select(
            "place", F.col("runs.start").alias("starts"), F.col("runs.count").alias("counts"))

    branching = texts.join(by_text(found.where("open")), "place").select("place", "text", "starts", "counts")
    edges = repeated_edges(branching, buckets)
    runs = settle(by_text(found.where("whole").select("place", "start", "count").unionByName(edges)))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in split_words(batch.column(1)):
                size = len(words.first) - 1
                starts, counts = (batch.column(c).slice(row, size) for c in (2, 3))
                owner = np.repeat(np.arange(size), starts.value_lengths().fill_null(0).to_numpy())
                gone = _cover(starts.flatten().to_numpy() + words.first[owner], counts.flatten().to_numpy(), len(words.hashes))
                left = np.flatnonzero(~gone)
                text = words.owner()[left]
                # Each word takes the white space after it along, but for the last of a text.
                last = np.ones(len(left), dtype=bool)
                last[:-1] = text[1:] != text[:-1]
                to = words.ends[left] + ~last
                change = np.zeros(len(words.data) + 1, dtype=np.int8)
                np.add.at(change, words.starts[left], 1)
                np.add.at(change, to, -1)
                spaced = words.data.copy()
                spaced[words.ends[left[~last]]] = 32
                kept = spaced[np.cumsum(change[:-1], dtype=np.int8) > 0]
                offsets = np.concatenate([[0], np.cumsum(np.bincount(text, to - words.starts[left], size))]).astype(np.int64)
                removed = np.bincount(words.owner()[gone], minlength=size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, size), pa.array(np.diff(words.first)), pa.array(removed.astype(np.int64)),
                     pa.LargeStringArray.from_buffers(size, pa.py_buffer(offsets), pa.py_buffer(kept)).cast(pa.string())],
                    ["id", "n_words", "n_removed", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.join(runs, "place", "left").select("id", "text", "starts", "counts").mapInArrow(
        remove, f"id {id_type}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document loses to repeated passages, with a digest of the others."""
    kept = without_repeats(read_documents(spark, data_dir, "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

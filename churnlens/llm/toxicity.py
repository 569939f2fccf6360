"""Score texts for toxicity with two smoothed language models.

One Kneser-Ney model is trained on texts labelled toxic and one on ordinary
texts. A text's evidence is the difference of its log-likelihoods under the two,
divided by its number of words. Words are runs of letters and digits (A-Z folded, ASCII
punctuation and white space part them). As in Kneser-Ney's lower orders, a word's count is the number of
contexts it occurs in, here texts, not how often it is repeated. Each class keeps
what a word's count exceeds the discount by, which grows with the word's count in the other class. The freed
mass is shared out by the word's count over the whole corpus, which both classes back off to.
Words that are rare, or usual in both classes, therefore give no evidence.
A logistic curve, fitted on labelled texts kept out of the counts, turns the
evidence into a score from 0 to 1.

The classes' own counts come from at most ``texts_per_class`` labelled texts of each class,
chosen by a hash of the id; this bounds the words that carry evidence, and so the model that is broadcast. The
shared counts cover every text. Every text is scored, whole. NULL and empty texts get the
score of no evidence. Rows with a NULL label don't train. Without texts of both
classes to learn from, every score is the share of toxic labels (0 without any).
Repeated rows are scored on their own, and only the id, text and label columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import read_documents, settle
from churnlens.llm.words import HashTable, range_hashes

TEXTS_PER_CLASS = 10_000
DISCOUNT = 1.0
SHARED = 5.0  # how much of what the other class would lead one to expect is discounted too
_FOLDS = 4
_PART = 1 << 19  # bytes looked at together

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[:128][[not chr(b).isalnum() for b in range(128)]] = 32


@dataclass
class Evidence:
    """Log-likelihood ratio of every word that has one, by its hash."""

    words: np.ndarray
    ratios: np.ndarray
    slope: float = 0.0
    offset: float = 0.0


def _words(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of words and the row each is in, for parts of bounded size.

    A part ends with a text or, in a text longer than a part, between words (or
    within a word that is itself longer).
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = int(edges[0])
    while at < edges[-1]:
        to = int(edges[np.searchsorted(edges, at + _PART, side="right") - 1])
        part = _FOLDED[data[at:to if to > at else min(at + _PART, int(edges[-1]))]]
        if to <= at and at + len(part) < edges[-1]:
            part = part[:int(np.flatnonzero(part == 32).max(initial=-1)) + 1 or len(part)]
        inside = np.zeros(len(part) + 1, dtype=bool)
        inside[1:] = part != 32
        # Texts touch in the buffer, so their edges part words as well.
        new_text = np.zeros(len(part) + 1, dtype=bool)
        new_text[edges[(edges >= at) & (edges <= at + len(part))] - at] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text[:-1]))
        stops = np.flatnonzero(inside[1:] & (np.append(~inside[2:], True) | new_text[1:])) + 1
        yield range_hashes(part.astype(np.uint64), starts, stops), np.searchsorted(edges, at + starts, side="right") - 1
        at += len(part)


def text_evidence(texts: pa.Array, model: Evidence, table: HashTable | None = None) -> np.ndarray:
    """Mean log-likelihood ratio per word of each text; 0 for a text without words."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    if len(model.words):
        table = table or HashTable(model.words, model.ratios)
        for words, row in _words(texts):
            total += np.bincount(row, table.look_up(words), len(texts))
            count += np.bincount(row, minlength=len(texts))
    return total / np.maximum(count, 1)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word, how many texts of a part use it, by label."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for words, row in _words(batch.column(0)):
            order = np.lexsort((row, words))
            words, row = words[order], row[order]
            first = np.ones(len(words), dtype=bool)
            first[1:] = (words[1:] != words[:-1]) | (row[1:] != row[:-1])
            distinct, at = np.unique(words[first], return_inverse=True)
            counts = [np.bincount(at[toxic[row[first]] == c], minlength=len(distinct)) for c in (False, True)]
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *map(pa.array, counts)], ["word", "n0", "n1"])


def shared_counts(docs: DataFrame, words: np.ndarray, text_col: str = "text") -> tuple[np.ndarray, int]:
    """How many texts use each of ``words``, and the sum of that over all words there are."""
    shared = docs.sparkSession.sparkContext.broadcast(HashTable(words, np.arange(1, len(words) + 1)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        counts = np.zeros(len(table.hashes) + 1, dtype=np.int64)  # the first is the sum over all words
        for batch in batches:
            for found, row in _words(batch.column(0)):
                # A text's repeats of any word are left out by one sort of its hashes.
                order = np.lexsort((found, row))
                found, row = found[order], row[order]
                first = np.ones(len(found), dtype=bool)
                first[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
                counts[0] += np.count_nonzero(first)
                known = table.look_up(found[first])
                counts += np.bincount(known[known > 0], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["at", "n"])

    totals = np.zeros(len(words) + 1, dtype=np.int64)
    # One row for each word that carries evidence.
    for r in docs.select(text_col).mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        totals[r["at"]] = r["n"]
    return totals[1:], int(totals[0])


def _ratios(counts: DataFrame, docs: DataFrame, text_col: str) -> Evidence:
    """Log ratio of each word's probabilities under the two models."""
    sums = settle(counts.groupBy("word").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))
    size = [float(n or 1) for n in sums.agg(F.sum("n0"), F.sum("n1")).first()]
    # One more text than counted, so the larger class must show more before it has mass of its own.
    expected = [(F.col(f"n{1 - c}") + 1) * F.lit(size[c] / size[1 - c]) for c in (0, 1)]
    own = [F.greatest(F.col(f"n{c}") - DISCOUNT - SHARED * expected[c], F.lit(0.0)) for c in (0, 1)]
    kept = sums.select("word", own[0].alias("own0"), own[1].alias("own1")).where("own0 > 0 OR own1 > 0").orderBy("word").toArrow()
    words = kept["word"].to_numpy().view(np.uint64)
    texts, everything = shared_counts(docs, words, text_col)
    lower = np.maximum(texts, 1) / max(everything, 1)
    p = []
    for c in (0, 1):
        mass = kept[f"own{c}"].to_numpy() / size[c]
        p.append(mass + (1 - mass.sum()) * lower)
    return Evidence(words, np.log(p[1] / p[0]))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method, lightly held to finite values."""
    scale = float(np.std(x)) or 1.0
    design = np.stack([x / scale, np.ones(len(x))], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
          texts_per_class: int = TEXTS_PER_CLASS) -> Evidence:
    """Learn from the texts of ``docs`` that ``labels`` (id, label 0 or 1) names; a quarter of them fits the curve."""
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    each = [min(texts_per_class, sizes.get(c, 0)) for c in (0, 1)]
    share = min(max(sizes.get(1, 0) / max(sum(sizes.values()), 1), 1e-9), 1 - 1e-9)
    nothing = Evidence(np.zeros(0, dtype=np.uint64), np.zeros(0), offset=float(np.log(share / (1 - share))))
    if not all(each):
        return nothing
    # Chosen from the labels alone; the ids are few enough to broadcast, so no other text moves.
    place = F.xxhash64("id", F.lit("sample"))
    chosen = [rows.where(F.col("toxic") == c).orderBy(place).limit(each[c]) for c in (0, 1)]
    ids = settle(chosen[0].unionByName(chosen[1]).distinct())
    fits = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(_FOLDS)) == 0
    sample = settle(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(ids), "id").select("text", "toxic", fits.alias("fits")))
    if sample.select("toxic", "fits").distinct().count() < 4:  # labels may name texts that aren't in the table
        return nothing
    model = _ratios(sample.where("NOT fits").select("text", "toxic").mapInArrow(
        _count_texts, "word long, n0 long, n1 long"), docs, text_col)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(text_evidence(batch.column(0), model)), batch.column(1)], ["x", "toxic"])

    kept = sample.where("fits").select("text", "toxic").mapInArrow(measure, "x double, toxic int").toArrow()
    model.slope, model.offset = _fit_curve(kept["x"].to_numpy(), kept["toxic"].to_numpy())
    model.offset += float(np.log(sizes[1] / sizes[0] * each[0] / each[1]))  # from the sample's shares to the labels'
    return model


def _scores(texts: pa.Array, model: Evidence) -> tuple[np.ndarray, np.ndarray]:
    evidence = text_evidence(texts, model)
    return evidence, 1 / (1 + np.exp(-np.clip(model.slope * evidence + model.offset, -30, 30)))


def score_texts(docs: DataFrame, model: Evidence, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``evidence`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, _scores(batch.column(1), shared.value))], ["id", "evidence", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        score, f"id {id_type}, evidence double, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: Evidence, text_col: str = "text", below: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``below`` or more, all columns kept; nothing shuffles."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(at), shared.value)[1] < below))

    return docs.mapInArrow(keep, docs.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept for testing: a fifth of all ids, by the CRC-32 of their text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; labels of the held-out fifth are never read for training."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = score_texts(docs, train(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")

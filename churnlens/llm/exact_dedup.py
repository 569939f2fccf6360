"""Exact duplicates: a two-pass Bloom filter decides which rows have to shuffle.

Texts are equal when they match after every run of white space becomes one
space. The first pass sets filter bits that two or more rows hit; the second
pass probes every row. A row with an unset bit has no copy and passes straight
through; only the others meet by digest. A false hit costs a shuffled row,
never a wrong answer.

A NULL text counts as empty. Of equal texts the smallest id stays (a NULL id
sorts after all others); rows that share both id and text count as one
document. An empty table gives an empty result; other columns are carried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import read_documents, settle

#: The filter never has more bits than this, so its broadcast stays below about 50 MB.
MAX_FILTER_BITS = 1 << 26
_PROBES = 2


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text with each run of white space made one space."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


def _slots(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits)) for i in range(_PROBES)]


def repeat_filter(digests: DataFrame, bits: int) -> DataFrame:
    """Filter words (64 bits each) with the bits that two or more rows of ``digests`` hit."""
    hits = digests.select(F.explode(F.array(*_slots(F.col("_digest"), bits))).alias("slot"))
    repeated = hits.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return repeated.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))


def probe(rows: DataFrame, words: DataFrame, bits: int) -> DataFrame:
    """Add ``_maybe``: whether all filter bits of a row's ``_digest`` are set."""
    found = F.lit(True)
    for i, slot in enumerate(_slots(F.col("_digest"), bits)):
        side = F.broadcast(words.select(F.col("word").alias(f"_w{i}"), F.col("bits").alias(f"_b{i}")))
        rows = rows.withColumn(f"_s{i}", slot)
        rows = rows.join(side, F.shiftright(f"_s{i}", 6) == F.col(f"_w{i}"), "left")
        found = found & F.expr(f"coalesce(getbit(_b{i}, cast(_s{i} & 63 as int)), 0) = 1")
    return rows.withColumn("_maybe", found).drop(
        *[f"_{k}{i}" for i in range(_PROBES) for k in "swb"])


def _groups(digests: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """The filter, the groups among the rows it lets through, and the filter's size."""
    rows = max(1, digests.count())
    bits = min(MAX_FILTER_BITS, max(1 << 12, 1 << (16 * rows - 1).bit_length()))
    words = settle(repeat_filter(digests, bits))
    some = probe(digests, words, bits).where("_maybe")
    by_id = some.groupBy("_digest", "_id").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), "n"))
    groups = by_id.groupBy("_digest").agg(first.alias("first"), F.sum("n").alias("group_size"))
    return words, settle(groups.select("_digest", F.col("first.id").alias("keep_id"),
                                       (F.col("first.n") > 1).alias("_again"), "group_size")), bits


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    digests = settle(docs.select(F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("_digest")))
    words, groups, bits = _groups(digests)
    probed = probe(digests, words, bits)
    alone = probed.where("not _maybe").select(
        "_id", "_digest", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    met = probed.where("_maybe").join(groups, "_digest").select("_id", "_digest", "keep_id", "group_size")
    return alone.unionByName(met).select(
        F.col("_id").alias(id_col), "keep_id", "group_size", F.expr("_id <=> keep_id").alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of every group of equal texts, all columns kept.

    Rows without a copy are written as they are read; only possible copies shuffle.
    """
    # The row travels as one struct, so no column of it can clash with a helper column.
    hashed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                         F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("_digest"))
    words, groups, bits = _groups(settle(hashed.select("_id", "_digest")))
    probed = probe(hashed, words, bits)
    winners = groups.select("_digest", F.col("keep_id").alias("_keep"), "_again")
    met = probed.where("_maybe").join(winners, "_digest").where("_id <=> _keep")
    return (probed.where("not _maybe").select("_row.*")
            .unionByName(met.where("not _again").select("_row.*"))
            .unionByName(met.where("_again").dropDuplicates(["_digest"]).select("_row.*")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which row of each group stays."""
    return duplicate_groups(read_documents(spark, data_dir, "doc_id", "text"))

"""Cut a table into shards under a byte limit by extendible hashing.

A document's place is a hash of its id. The directory is addressed by the
leading bits of that hash: one bucket holds everything at depth 0, and only a
bucket over the limit splits on its next bit, until each fits. ``write_shards`` writes the
documents by these labels, one Parquet folder for each shard.

Bytes are those of the UTF-8 text; NULL and empty texts have 0 and still get a
shard. A document larger than the limit ends in a bucket of its own kind with
``fits`` false, as do rows that repeat one id and text beyond the limit, which no hash can
part. An empty table gives an empty result. Only the id and text columns are read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import read_documents, settle
from churnlens.session import workspace

SHARD_BYTES = 256 << 20
MAX_DEPTH = 62
_STEP = 8  # bits that one pass looks ahead
_FILES = 8  # files of a shard, written by different tasks


def _prefix(place: Column, depth: Column) -> Column:
    """The leading ``depth`` bits of a 62-bit place."""
    return F.call_function("shiftright", place, (F.lit(MAX_DEPTH) - depth).cast("int"))


def shard_directory(places: DataFrame, limit: int) -> DataFrame:
    """Buckets that no longer split: ``depth``, ``prefix``, ``bytes``, ``documents``.

    Each pass sums the rows of the buckets still too large at the next few
    depths at once, and keeps for every row's branch the first depth that fits.
    """
    done: DataFrame | None = None
    large = None
    depth = 0
    while True:
        last = min(depth + _STEP, MAX_DEPTH)
        rows = places
        if large is not None:
            at = _prefix(F.col("place"), F.lit(depth - 1))
            rows = places.withColumn("_at", at).join(large.select(F.col("prefix").alias("_at")), "_at", "left_semi")
        # Sums at the deepest level first, so the upper levels add few rows.
        deepest = rows.groupBy(_prefix(F.col("place"), F.lit(last)).alias("deep")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("documents"))
        levels = deepest.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(last)))) \
            .withColumn("prefix", F.call_function("shiftright", F.col("deep"), (F.lit(last) - F.col("depth")).cast("int")))
        sums = settle(levels.groupBy("depth", "prefix").agg(
            F.sum("bytes").alias("bytes"), F.sum("documents").alias("documents")))
        too_large = (F.col("bytes") > limit) & (F.col("documents") > 1) & (F.col("depth") < MAX_DEPTH)
        over = sums.where(too_large)
        parents = over.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        split = sums.withColumn("parent", F.call_function("shiftright", F.col("prefix"), F.lit(1)))
        # A bucket exists where its parent had to split; those of the first depth always do.
        real = split.where(~too_large & (F.col("depth") > depth)).join(
            parents, ["depth", "parent"], "left_semi").drop("parent")
        real = real.unionByName(sums.where(~too_large & (F.col("depth") == depth)))
        done = real if done is None else done.unionByName(real)
        large = over.where(F.col("depth") == last)
        if last == MAX_DEPTH or large.isEmpty():
            return settle(done)
        depth = last + 1


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_bytes``, ``shard`` (its bits, e.g. ``0110``), ``shard_bytes``, ``fits``."""
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - MAX_DEPTH)
    places = settle(docs.select(
        F.col(id_col).alias("id"), place.alias("place"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes")))
    directory = shard_directory(places, limit)
    depths = [r["depth"] for r in directory.select("depth").distinct().collect()]  # at most 63 numbers
    bits = F.when(F.col("depth") == 0, F.lit("")).otherwise(
        F.lpad(F.bin("prefix"), F.col("depth").cast("int"), F.lit("0")))
    shards = directory.select("depth", "prefix", bits.alias("shard"), F.col("bytes").alias("shard_bytes"))
    keyed = places.withColumn("depth", F.explode(F.array(*[F.lit(d) for d in sorted(depths)]))) \
        .withColumn("prefix", _prefix(F.col("place"), F.col("depth"))) if depths else \
        places.withColumn("depth", F.lit(0)).withColumn("prefix", F.lit(0).cast("long"))
    return keyed.join(shards, ["depth", "prefix"]).select(
        F.col("id").alias(id_col), F.col("bytes").alias("n_bytes"), "shard", "shard_bytes",
        (F.col("shard_bytes") <= limit).alias("fits"))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Write ``docs`` to the new folder ``path``, one folder ``shard=s<bits>`` for each shard; read them back."""
    labels = settle(assign_shards(docs, limit, id_col, text_col).select("shard").distinct())
    depths = [r[0] for r in labels.select(F.length("shard")).distinct().collect()]  # at most 63 numbers
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - MAX_DEPTH)
    # No shard's bits begin another's, so each place has one shard.
    bits = F.lpad(F.bin(place), MAX_DEPTH, F.lit("0"))
    dealt = docs.withColumn("_bits", bits).withColumn(
        "_depth", F.explode(F.array(*map(F.lit, depths)).cast("array<int>"))).withColumn(
        "shard", F.col("_bits").substr(F.lit(1), F.col("_depth"))).drop("_depth").join(labels, "shard")
    dealt.withColumn("shard", F.concat(F.lit("s"), "shard")).repartition(
        "shard", F.pmod(F.hash("_bits"), F.lit(_FILES))).select(
        *docs.columns, "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(docs.withColumn("shard", F.lit("")).schema).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents by shard, none above 256 MB of text unless a single document is; the shard of each."""
    written = write_shards(read_documents(spark, data_dir), workspace(spark, data_dir, "shards", uuid.uuid4().hex))
    rows = written.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          F.expr("substring(shard, 2)").alias("shard"))
    sizes = settle(rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")))
    return rows.join(sizes, "shard").select(
        "doc_id", "n_bytes", "shard", "shard_bytes", (F.col("shard_bytes") <= SHARD_BYTES).alias("fits"))

"""Mix sources to target weights by a low-discrepancy schedule of equal word blocks.

Each source's documents are put in a hashed order and laid end to end; the
resulting stream of words is cut into blocks of ``block_words``. The schedule
maps golden-ratio points through the cumulative target shares, so each slot of
the mix belongs to a source and every stretch of slots holds the sources in
nearly their target proportions. The r-th slot of a source takes its r-th
block, starting over when the stream ends; the last slot stops at the target.

Sources sort by code point with NULL last and weigh 3, 1, 2, repeating. Together
they share ``epochs`` times all words; none gets more than ``max_repeats`` times
its own words, and what it can't take goes to the others by weight. A NULL or
empty text has no words and is never taken; a table without words gives targets
of 0. Rows that repeat an id are measured and taken as rows of their own. Only the
id, source and text columns are read, so other columns can't clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.tables import read_documents, settle

WORD = "[^\\x20\\x09-\\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
BLOCK_WORDS = 1 << 16
GOLDEN_STEP = 0.6180339887498949
_CHUNK = 4096  # slots, or documents on average, that one window ranks
_GRID = 1024


def source_targets(sizes: DataFrame, epochs: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """One row per source: its number ``s``, words, and the words the mix should take.

    Raising one level for all sources fills each up to ``level * weight`` or its
    cap. Sorted by cap over weight, the capped sources come first, so the level
    follows from running sums. The frame has a row per source, not per document.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                             F.count(F.lit(1)).alias("documents"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    by_cap = Window.orderBy((F.col("cap") / F.col("weight")), "s")
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (per_source.withColumn("s", number)
            .withColumn("weight", F.element_at(weights, F.pmod("s", F.lit(len(WEIGHTS))).cast("int") + 1))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("level", (F.sum("source_size").over(everything) * F.lit(epochs)
                                  - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                                              F.col("level"))).over(everything))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .withColumn("quota", F.floor("target"))
            .select("s", "source", "source_size", "documents", "target", "quota"))


def _running(rows: DataFrame, chunk: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Sum of ``value`` over the earlier rows of the same source, chunk by chunk.

    Chunks hold a few thousand rows whatever a source's size, and only one row
    per chunk enters the window over a whole source.
    """
    earlier = [Window.unboundedPreceding, -1]
    totals = settle(rows.groupBy("s", chunk).agg(F.sum(value).alias("_total")))
    totals = totals.withColumn("_skip", F.coalesce(
        F.sum("_total").over(Window.partitionBy("s").orderBy(chunk).rowsBetween(*earlier)), F.lit(0)))
    inside = F.sum(value).over(Window.partitionBy("s", chunk).orderBy(*order).rowsBetween(*earlier))
    return (rows.withColumn("_inside", F.coalesce(inside, F.lit(0)))
            .join(totals.drop("_total"), ["s", chunk])
            .withColumn(name, F.col("_skip") + F.col("_inside")).drop("_skip", "_inside"))


def source_streams(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Lay each source's documents end to end in hashed order: adds ``start``, its first word."""
    place = F.xxhash64("id", F.lit("shuffle"))
    share = F.shiftrightunsigned(place, 11) / F.lit(float(1 << 53))
    known = F.broadcast(sources.select("s", "source", "documents"))
    rows = (sizes.join(known, sizes["source"].eqNullSafe(known["source"]))
            .select("id", "size", "s", place.alias("place"),
                    F.floor(share * F.ceil(F.col("documents") / _CHUNK)).alias("part")))
    return _running(rows, "part", [F.col("place"), F.col("id"), F.col("size")], F.col("size"), "start")


def schedule(spark: SparkSession, sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot``, source ``s``, ``block`` and how many words it takes.

    A source that the first slots leave short of its quota gets the missing
    ones after them; their number grows with the logarithm of the schedule.
    """
    size, quota, block = F.col("source_size"), F.col("quota"), F.lit(block_words)
    share = Window.orderBy("s")
    total = Window.partitionBy()
    plan = settle(sources.where("quota > 0")
                  .withColumn("blocks", F.ceil(size / block))
                  .withColumn("slots", F.floor(quota / size) * F.col("blocks")
                              + F.ceil((quota % size) / block))
                  .withColumn("all_slots", F.sum("slots").over(total))
                  .withColumn("high", F.sum("slots").over(share) / F.col("all_slots"))
                  .withColumn("low", F.col("high") - F.col("slots") / F.col("all_slots")))
    count = plan.agg(F.max("all_slots")).first()[0] or 0
    # A grid over [0, 1) turns the search for a point's source into an equality join.
    cells = plan.select("s", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * _GRID), F.least(F.floor(F.col("high") * _GRID), F.lit(_GRID - 1)))).alias("cell"))
    point = (F.col("id") + 0.5) * GOLDEN_STEP
    points = spark.range(count).select(F.col("id").alias("slot"), (point - F.floor(point)).alias("x"))
    points = points.withColumn("cell", F.floor(F.col("x") * _GRID))
    placed = points.join(F.broadcast(cells), "cell").where("x >= low and x < high").select(
        "slot", "s", F.floor(F.col("slot") / _CHUNK).alias("part"))
    ranked = settle(_running(placed, "part", [F.col("slot")], F.lit(1), "rank").select("slot", "s", "rank"))
    given = ranked.groupBy("s").agg(F.count(F.lit(1)).alias("given"))
    short = (plan.join(F.broadcast(given), "s", "left")
             .withColumn("given", F.coalesce("given", F.lit(0))).where("given < slots")
             .select((F.lit(count) + F.col("s")).alias("slot"), "s",
                     F.explode(F.sequence("given", F.col("slots") - 1)).alias("rank")))
    around, at = F.floor(F.col("rank") / F.col("blocks")), F.col("rank") % F.col("blocks")
    left = F.least(size, quota - around * size) - at * block
    return (ranked.unionByName(short).join(F.broadcast(plan), "s").where("rank < slots")
            .select("slot", "s", around.alias("cycle"), at.alias("block"),
                    F.least(block, left).alias("words")).where("words > 0"))


def mix_order(spark: SparkSession, streams: DataFrame, sources: DataFrame,
              block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: which words of which document (``from``, ``words``) each slot takes."""
    pieces = streams.where("size > 0").select(
        "id", "s", "start", "size", F.explode(F.sequence(
            F.floor(F.col("start") / block_words),
            F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"))
    slots = schedule(spark, sources, block_words).withColumnRenamed("words", "limit")
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("limit"))
    return pieces.join(slots, ["s", "block"]).select(
        "slot", "cycle", "s", "start", "id", (begin - F.col("start")).alias("from"),
        (end - begin).alias("words")).where("words > 0")


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, DataFrame]:
    sizes = settle(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = settle(source_targets(sizes))
    return sources, settle(source_streams(sizes, sources))


def taken_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    sources, streams = _measured(docs, id_col, text_col, source_col)
    mix = mix_order(docs.sparkSession, streams, sources)
    taken = mix.groupBy("s", "start").agg(F.sum("words").alias("taken"))
    # Among rows with words, source and start name one row.
    found = streams.where("size > 0").join(taken, ["s", "start"], "left")
    rows = found.unionByName(streams.where("size = 0"), allowMissingColumns=True)
    return rows.join(F.broadcast(sources), "s").select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: a row for each time a document is used.

    A document taken whole keeps its text; one that the end of a source's quota
    cuts keeps its first words, joined by single spaces. Documents without words
    are left out. Rows that share an id are used equally often.
    """
    sources, streams = _measured(docs, id_col, text_col, source_col)
    mix = mix_order(docs.sparkSession, streams, sources)
    uses = mix.groupBy("id", "s", "start", "cycle").agg(F.sum("words").alias("words"))
    uses = uses.groupBy("id", "cycle").agg(F.max("words").alias("words"))
    uses = settle(uses.groupBy(F.col("id").alias("_id")).agg(F.collect_list("words").alias("_uses")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    text = F.col(f"_row.`{text_col}`")
    used = docs.select(row, F.col(id_col).alias("_key")).join(uses, F.expr("_key <=> _id")).select(
        "_row", F.explode("_uses").alias("_words"))
    cut = F.when(F.regexp_count(text, F.lit(WORD)) <= F.col("_words"), text).otherwise(
        F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1),
                             F.col("_words").cast("int")), " "))
    return used.select(*[cut.alias(c) if c == text_col else F.col(f"_row.`{c}`").alias(c)
                         for c in docs.columns])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return taken_words(read_documents(spark, data_dir, "doc_id", "source", "text"))

"""Fingerprint texts by what follows their common words, and compare fingerprints.

Common words (articles, prepositions, auxiliaries) are spread over any prose but
hardly occur in menus or tables. Each is an anchor; it and the next
``CHAIN`` words that aren't common make one signature. The set of a text's signatures
is its fingerprint, written as sorted 8-digit hashes. Likeness is the Jaccard
similarity of two sets.

``similar_texts`` finds all pairs of a table above a likeness. Sets so different in
size that they can't reach it never meet: sizes are cut into classes, and a set is only
compared inside its own and the next class. There, two sets must share one of
their rarest signatures before they are compared.

A text without any such chain, such as a list or one in capitals, has a signature for
every ``CHAIN`` words in a row, and one of fewer words for every ``RUN`` characters in a
row, so scripts without spaces are covered whole; a still shorter text is one signature. An empty
or NULL text has an empty fingerprint; two empty fingerprints are alike (1). Equal
texts have equal fingerprints. An empty table gives an empty result. Where
the next id names several rows, a document has a result for each. Only the id and text
columns are read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.ranking import global_rank
from churnlens.llm.tables import read_documents, settle

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from has have in is it not of on or that the this to was were with "
    "au ce dans de des du elle en est et il je la le les ne pas pour que qui sur un une "
    "auf das dem den der die ein eine im ist mit nicht sich sie und von zu "
    "al como con del el es los las no o para por se su y").split()
CHAIN = 3
RUN = 8
_MARK = "\u0001"


def _common_words() -> str:
    """A pattern for whole common words in either case of the first letter, grouped by that letter."""
    rests: dict[str, list[str]] = {}
    for word in sorted(set(ANCHORS)):
        rests.setdefault(word[0], []).append(word[1:])
    words = "|".join(f"[{a}{a.upper()}](?:{'|'.join(rest)})" for a, rest in rests.items())
    return f"(?<!\\S)(?:{words})(?!\\S)"


# The words after a mark; the look-ahead lets chains overlap.
_FOLLOWING = f"{_MARK}(?=((?:[\\s{_MARK}]*+[^\\s{_MARK}]++){{{CHAIN}}}))"
# Words or characters in a row, from each word or character on.
_WORDS = f"(?<!\\S)(?=(\\S++(?:\\s++\\S++){{{CHAIN - 1}}}))"
_CHARACTERS = f"(?s)(?=(.{{{RUN}}}))"


def _hashes(text: str, pattern: str) -> Column:
    """The distinct hashes of what ``pattern`` finds in column ``text``."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), lambda part: F.hash(part)))


def with_signatures(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the distinct signatures of column ``text`` as an array of int.

    One step per column, so no pattern is matched twice.
    """
    marked, found = f"_{name}_marked", f"_{name}_found"
    rows = rows.withColumn(marked, F.regexp_replace(text, _common_words(), _MARK))
    rows = rows.withColumn(found, _hashes(marked, _FOLLOWING))
    for pattern in (_WORDS, _CHARACTERS):
        rows = rows.withColumn(found, F.when(F.size(found) > 0, F.col(found)).otherwise(_hashes(text, pattern)))
    return rows.withColumn(name, F.when(F.size(found) > 0, F.col(found)).when(
        F.length(text) > 0, F.array(F.hash(text))).otherwise(F.array().cast("array<int>"))).drop(marked, found)


def fingerprint(found: Column) -> Column:
    """Signatures as one string: sorted, eight hexadecimal digits each."""
    digits = F.transform(F.array_sort(found), lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))
    return F.array_join(digits, "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature arrays; 1 when both are empty."""
    shared = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - shared
    return F.when(either == 0, F.lit(1.0)).otherwise(shared / either)


def similar_texts(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of different fingerprints at least ``least`` alike: ``a``, ``b`` (smallest ids) and ``likeness``.

    Texts with equal fingerprints are one class, represented by its smallest id.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = with_signatures(texts, "text", "set").select("id", F.array_sort("set").alias("set"))
    sets = settle(found.where(F.size("set") > 0).groupBy("set").agg(F.min("id").alias("id")))
    size = F.size("set")
    step = math.log(1 / least)
    sets = sets.withColumn("size_class", F.floor(F.log(size) / F.lit(step)).cast("int"))
    uses = sets.select(F.explode("set").alias("s")).groupBy("s").agg(F.count(F.lit(1)).alias("uses"))
    # Sets this alike must share one of these many first signatures in any common order.
    first = (size - F.ceil(size * least) + 1).cast("int")
    each = sets.select("id", "size_class", size.alias("size"), first.alias("first"), F.explode("set").alias("s"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("uses", "s"))
    rare = settle(each.join(uses, "s").where("uses > 1").withColumn("rank", rank).where("rank <= first").select(
        "id", "size_class", "size", "s"))
    left = rare.select(F.col("id").alias("a"), F.col("size").alias("size_a"), "s",
                       F.explode(F.array("size_class", F.col("size_class") + 1)).alias("size_class"))
    right = rare.select(F.col("id").alias("b"), F.col("size").alias("size_b"), "s", "size_class")
    reachable = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b")))
    pairs = left.join(right, ["s", "size_class"]).where(
        reachable & (F.col("size_a") >= F.col("size_b") * least)).select("a", "b").distinct()
    full = sets.select("id", "set")
    compared = (pairs.join(full.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
                .join(full.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b"))
    return compared.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                           likeness(F.col("set_a"), F.col("set_b")).alias("likeness")).where(F.col("likeness") >= least)


def _next_documents(docs: DataFrame) -> DataFrame:
    """For each id: the next one in descending order (the first after the last), and half its text's length."""
    lengths = docs.groupBy("id").agg(F.max(F.floor(F.length("text") / 2)).alias("half"))
    placed = settle(global_rank(lengths, [F.desc_nulls_last("id")], name="place"))
    count = placed.count()
    after = placed.select(F.col("id").alias("next_id"),
                          F.when(F.col("place") == 1, F.lit(count)).otherwise(F.col("place") - 1).alias("place"))
    return placed.join(after, "place").select("id", "half", "next_id")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and a copy whose second half comes from the next document's beginning.

    Shows how far a fingerprint survives an edit (``near_edited``), and how alike
    unrelated texts are (``near_next``).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    needed = settle(_next_documents(rows))
    # Null-safe, as a row without an id is also some document's next.
    following = rows.join(needed.withColumnRenamed("id", "to"), rows["id"].eqNullSafe(needed["next_id"]))
    following = with_signatures(following, "text", "next_set").select(
        "to", F.expr("substring(text, 1, half)").alias("tail"), "next_set")
    head = F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))")
    both = rows.join(following, rows["id"].eqNullSafe(following["to"])).select(
        "id", "text", "next_set", F.concat(head, "tail").alias("edited"))
    sets = with_signatures(with_signatures(both, "text", "own"), "edited", "edited_set").select(
        "id", F.length("text").cast("long").alias("n_chars"), "edited", "own", "edited_set", "next_set")
    return sets.select(
        F.col("id").alias(id_col), "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("edited_set")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited_set")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_set")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return compare_with_edits(read_documents(spark, data_dir, "doc_id", "text"))

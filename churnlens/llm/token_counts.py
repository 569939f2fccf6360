"""Token counts of whole texts, counting the pieces of each distinct pre-token once.

A pre-token here is a run of white space with the characters up to the next
white space: a byte-level BPE tokenizer splits at least there, so the counts of
a text's pre-tokens add up to the text's own. Pre-tokens that many documents
use are counted once for the whole corpus and broadcast in a table of at most
``SHARED_PRETOKENS`` rows. Each document sums its frequencies against it; the
frequencies of all other pre-tokens join the rest of the counted pre-tokens by
shuffle. Ids are never returned by any step.

NULL and empty texts have no tokens. Repeated rows, also rows that repeat an id,
are counted on their own. An empty table gives an empty result. Only the id and
text columns are read.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import read_documents, settle, small_batches

SHARED_PRETOKENS = 1 << 17
TOKEN_LIMIT = 1024
#: Unicode's White_Space property, which byte-level pre-tokenizers split on.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_find_pretokens = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+").findall


def pretokens(text: str | None) -> list[str]:
    return _find_pretokens(text or "")


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch.column(0):
            counts.update(pretokens(text.as_py()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["pretoken", "uses"])


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    """The tokenizer of this worker process, on one thread as Spark gives a task one core."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def counted_pretokens(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every distinct pre-token of a one-column frame with its number of ``uses`` and ``pieces``."""

    with open(tokenizer_file, encoding="utf-8") as file:  # executors need not see the file
        tokenizer_json = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_json)
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([len(e) for e in found], pa.int32())], ["pretoken", "uses", "pieces"])

    distinct = (texts.mapInArrow(_vocabulary, "pretoken string, uses long")
                .groupBy("pretoken").agg(F.sum("uses").alias("uses")))
    with small_batches(texts.sparkSession):
        return settle(distinct.mapInArrow(count, "pretoken string, uses long, pieces int"))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_bytes`` and ``n_tokens`` as the tokenizer's library counts them."""
    counted = counted_pretokens(docs.select(text_col), tokenizer_file)
    shared = counted.orderBy(F.desc("uses"), "pretoken").limit(SHARED_PRETOKENS).toArrow()
    known = docs.sparkSession.sparkContext.broadcast(
        dict(zip(shared["pretoken"].to_pylist(), shared["pieces"].to_pylist())))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = known.value
        for batch in batches:
            sums, rest = [], []
            for text in batch.column(1).to_pylist():
                total, others = 0, Counter()
                for pretoken in pretokens(text):
                    n = pieces.get(pretoken)
                    if n is None:
                        others[pretoken] += 1
                    else:
                        total += n
                sums.append(total)
                rest.append(others)
            ends = np.cumsum([0] + [len(r) for r in rest])
            names = pa.array([p for r in rest for p in r], pa.string())
            uses = pa.array([n for r in rest for n in r.values()], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64()),
                 pa.array(sums, pa.int64()), pa.ListArray.from_arrays(ends.astype(np.int32), names),
                 pa.ListArray.from_arrays(ends.astype(np.int32), uses)],
                ["id", "n_bytes", "n_known", "pretokens", "uses"])

    id_type = docs.schema[id_col].dataType.simpleString()
    measured = docs.select(id_col, text_col).mapInArrow(
        measure, f"id {id_type}, n_bytes long, n_known long, pretokens array<string>, uses array<int>")
    with small_batches(docs.sparkSession):
        rows = settle(measured.withColumn("row", F.monotonically_increasing_id()))
    others = rows.select("row", F.explode(F.arrays_zip("pretokens", "uses")).alias("p")).select(
        "row", F.col("p.pretokens").alias("pretoken"), F.col("p.uses").alias("n"))
    joined = others.join(counted.select("pretoken", "pieces"), "pretoken") \
        .groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("n_other"))
    return rows.select("row", "id", "n_bytes", "n_known").join(joined, "row", "left").select(
        F.col("id").alias(id_col), "n_bytes",
        (F.col("n_known") + F.coalesce("n_other", F.lit(0))).alias("n_tokens"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary, and which exceed the context limit."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_documents(spark, data_dir, "doc_id", "text"),
                          os.path.join(folder, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

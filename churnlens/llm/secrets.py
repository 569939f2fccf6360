"""Find credentials in texts through a trigram index.

From each rule's pattern follows a Boolean query: alternatives (OR) of literals
whose trigrams must all occur (AND). Each batch of documents is one segment of
the index: a postings list per trigram that some query uses. Intersecting and
joining postings gives the candidates of a rule, and only those are searched
with its pattern. A rule whose pattern demands no trigram scans every document.

Matches are leftmost and non-overlapping per rule; those shorter than the rule's
minimum are dropped. Spans are code points, end exclusive. NULL and empty texts
have no findings. Repeated rows are scanned on their own, an empty table gives an
empty result, and only the id and text columns are read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnlens.llm.tables import read_documents

try:
    from re import _constants as _op, _parser
except ImportError:  # before Python 3.11
    import sre_constants as _op
    import sre_parse as _parser

_MOST_LITERALS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of ``group`` in a real finding."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=6, group=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
)


def _literals(parsed) -> list[set[str]]:
    """The runs of literal text that every match holds, each as its set of alternatives."""
    runs: list[set[str]] = []
    open_run = {""}

    def close() -> None:
        nonlocal open_run
        if open_run != {""}:
            runs.append(open_run)
        open_run = {""}

    def extend(choices: set[str]) -> None:
        nonlocal open_run
        if len(open_run) * len(choices) > _MOST_LITERALS:
            close()
        open_run = {a + b for a, b in product(open_run, choices)}

    for kind, value in parsed:
        if kind is _op.LITERAL:
            extend({chr(value)})
        elif kind is _op.SUBPATTERN:
            inner = _whole(value[-1])
            if inner is None:
                close()
                runs.extend(_literals(value[-1]))
            else:
                extend(inner)
        elif kind is _op.BRANCH:
            inner = [_whole(branch) for branch in value[1]]
            if None in inner:
                close()
            else:
                extend(set().union(*inner))
        elif kind is _op.MAX_REPEAT and value[:2] == (0, 1) and _whole(value[2]) is not None:
            extend({""} | _whole(value[2]))
        else:
            close()
    close()
    return runs


def _whole(parsed) -> set[str] | None:
    """Every text that this part of a pattern matches, or None if it isn't a short list."""
    found = {""}
    for kind, value in parsed:
        if kind is _op.LITERAL:
            more = {chr(value)}
        elif kind is _op.SUBPATTERN:
            more = _whole(value[-1])
        elif kind is _op.BRANCH:
            parts = [_whole(branch) for branch in value[1]]
            more = None if None in parts else set().union(*parts)
        elif kind is _op.MAX_REPEAT and value[:2] == (0, 1):
            more = _whole(value[2])
            more = None if more is None else more | {""}
        else:
            more = None
        if more is None or len(found) * len(more) > _MOST_LITERALS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(rule: Rule) -> list[list[frozenset[str]]]:
    """AND over runs, OR over alternatives, AND over trigrams (lower case); [] if none is demanded."""
    query = []
    for run in _literals(_parser.parse(rule.pattern)):
        options = [frozenset(t[i:i + 3].lower() for i in range(len(t) - 2)) for t in run]
        if all(options):
            query.append(options)
    return query


def _candidates(query: list[list[frozenset[str]]], postings: dict[str, np.ndarray], rows: int) -> np.ndarray:
    """Row numbers whose texts satisfy the query; every row for a query without trigrams."""
    found = np.arange(rows)
    for run in query:
        options = []
        for trigrams in run:
            rows_of = [postings[t] for t in sorted(trigrams, key=lambda t: len(postings[t]))]
            both = rows_of[0]
            for more in rows_of[1:]:
                both = np.intersect1d(both, more, assume_unique=True)
            options.append(both)
        found = np.intersect1d(found, np.concatenate(options))
    return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id and ``findings``, an array of (kind, start, end) by start, then rule order."""
    queries = [trigram_query(rule) for rule in rules]
    trigrams = sorted({t for query in queries for run in query for option in run for t in option})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [rule.compiled() for rule in rules]
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            lowered = [t.lower() for t in texts]
            postings = {t: np.flatnonzero([t in text for text in lowered]) for t in trigrams}
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for number, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                for row in _candidates(query, postings, len(texts)):
                    found[row].extend((m.start(), number, m.end()) for m in pattern.finditer(texts[row])
                                      if m.end(rule.group) - m.start(rule.group) >= rule.least)
            findings = [[{"kind": rules[n].kind, "start": start, "end": end} for start, n, end in sorted(rows)]
                        for rows in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(findings, kind)], ["id", "findings"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        scan, f"id {id_type}, findings array<struct<kind: string, start: bigint, end: bigint>>"
    ).withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, all spans."""
    from pyspark.sql import functions as F

    found = find_secrets(read_documents(spark, data_dir, "doc_id", "text"))
    base = F.filter("findings", lambda f: f["kind"].isin([r.kind for r in BASE_RULES]))

    def written(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(r.kind) for r in BASE_RULES],
                        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("findings")).alias("spans"))

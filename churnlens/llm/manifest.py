"""A Merkle manifest of a table: digests that prove a row belongs to the table as it was.

Each row is a leaf. Within a group (a source, say) the leaves stand in the order of their ids; every
``ARITY`` consecutive nodes (the last run may be shorter, even one) become
their parent until one node, the group's subroot, remains. The subroots, in the order of
the groups, form the root in the same way. A row's witness lists the siblings on its
way up, so its leaf, its witness and the root suffice to check it.

Trees grow by appending. ``OpenTree`` takes nodes in order and gives the siblings known so
far to every open subtree; each node that completes a run extends those of the others.
A task appends one aligned block of ``ARITY ** LEVELS`` leaves; the blocks' roots are then
appended in blocks of the same size, and so on, so a group of any size is spread
over many tasks and none holds more than one block. A leaf's witness is that of its
block's root added to its own.

Digests are SHA-256 as lower-case hex text; a parent's is that of its children's one after another. A leaf's
is that of its columns, each as its length in bytes, ``:`` and its value as text, or ``-`` for NULL. Rows without a group or
id come first; rows that share both follow by leaf. An empty table has an empty manifest. Only the
named columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.tables import read_documents, settle

ARITY = 3
LEVELS = 6
_STEPS = "array<struct<left:string,right:string>>"
_STEP_TYPE = pa.struct([("left", pa.string()), ("right", pa.string())])


class OpenTree:
    """A tree that grows by one node at a time; ``steps[j]`` holds the siblings left and right of each node of level j."""

    def __init__(self, arity: int = ARITY) -> None:
        self.arity = arity
        self.open: list[list[str]] = [[]]  # by level, the nodes whose run isn't complete
        self.steps: list[list[tuple[str, str]]] = [[]]

    def append(self, digest: str, level: int = 0) -> None:
        if level == len(self.open):
            self.open.append([])
            self.steps.append([])
        self.open[level].append(digest)
        if len(self.open[level]) == self.arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        self.steps[level] += [("".join(run[:i]), "".join(run[i + 1:])) for i in range(len(run))]
        self.append(sha256("".join(run).encode()).hexdigest(), level + 1)

    def close(self, height: int | None = None) -> tuple[str, int]:
        """Complete the short runs up to ``height``, or to the first level with a single node; its digest and level."""
        level = 0
        while level < height if height is not None else len(self.steps[level]) + len(self.open[level]) > 1:
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0], level


def _grow(nodes: pa.Table, levels: int) -> pa.Table:
    """Append one block of nodes; adds each one's ``witness`` within the block, and the block's ``top``."""
    nodes = nodes.sort_by("position")
    first = nodes.column("position")[0].as_py()
    tree = OpenTree()
    for digest in nodes.column("digest").to_pylist():
        tree.append(digest)
    # A block after the first, or a full one, has to reach the height of its neighbours.
    top, height = tree.close(levels if first or len(nodes) == ARITY ** levels else None)
    steps = pa.array([{"left": a, "right": b} for level in tree.steps[:height] for a, b in level], _STEP_TYPE)
    offsets = np.cumsum([0, *map(len, tree.steps[:height])])[:height].astype(np.int64)
    places = offsets[None] + np.arange(len(nodes))[:, None] // ARITY ** np.arange(height)[None]
    witness = pa.ListArray.from_arrays(np.arange(len(nodes) + 1, dtype=np.int32) * height, steps.take(pa.array(places.ravel())))
    return nodes.drop(["block"]).append_column("witness", witness).append_column("top", pa.array([top] * len(nodes)))


def _block(levels: int) -> Column:
    return F.expr(f"position DIV {ARITY ** levels}")


def grow_trees(nodes: DataFrame, levels: int = LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """Build a tree over the ``digest`` of each ``tree`` by ``position`` (0, 1, ...); further columns are carried.

    Returns the nodes appended in each pass with their ``witness`` in that pass,
    and the last tops: ``tree``, ``digest``.
    """
    passes = []
    while True:
        rest = [f for f in nodes.schema.fields]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest) + f", witness {_STEPS}, top string"
        block = _block(levels)
        grown = settle(nodes.withColumn("block", block).groupBy("tree", "block").applyInArrow(
            lambda part: _grow(part, levels), schema))
        passes.append(grown)
        nodes = grown.where(F.col("position") % ARITY ** levels == 0).select("tree", block.alias("position"), F.col("top").alias("digest"))
        if nodes.where("position > 0").isEmpty():
            return passes, nodes.select("tree", "digest")


def whole_witnesses(passes: Sequence[DataFrame], above: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The nodes of the first pass with their whole ``witness``.

    It ends in the witness that ``above`` has for the node's ``tree``, whose other columns are added.
    Witnesses are joined from the top down, so every key meets at most one block of nodes.
    """
    carried = [c for c in above.columns if c not in ("tree", "witness")]
    upper = above.withColumn("block", F.lit(0).cast("long"))
    for grown in reversed(passes):
        rows = grown.drop("top").withColumn("block", _block(levels)).join(
            upper.withColumnRenamed("witness", "more"), ["tree", "block"]).withColumn(
            "witness", F.concat("witness", "more")).drop("block", "more")
        upper = rows.select("tree", F.col("position").alias("block"), "witness", *carried)
    return rows


def numbered(rows: DataFrame, order: Sequence[str], within: str | None = None) -> DataFrame:
    """Add ``position``, 0, 1, ... by ``order``, which starts with ``within`` where positions restart.

    Rows are dealt out by ranges of the whole order and numbered while each range is
    written; the counts of earlier ranges are added afterwards.
    """
    placed = settle(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_at", 33))
    group = [within] if within else []
    # One row for each range and group in it.
    counts = settle(placed.groupBy("_range", *group).agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first")))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    return placed.join(starts, ["_range", *group]).withColumn(
        "position", F.col("_before") + F.col("_at") - F.col("_first")).drop("_range", "_at", "_before", "_first")


def leaf_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row's columns."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that ``leaf`` leads to with its siblings."""
    return F.aggregate(witness, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(witness: Column) -> Column:
    """The digest of all siblings, from the leaf's to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def build_manifest(leaves: DataFrame, id_col: str, group_col: str, levels: int = LEVELS) -> DataFrame:
    """``leaves`` (id, group, ``leaf`` and more) with their ``witness``, ``subroot`` and ``root``."""
    # As text that is never NULL, groups can be joined, and rows without one come first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col("leaf").alias("digest"),
                         F.struct("*").alias("row"))
    passes, subroots = grow_trees(numbered(rows, ["tree", "id", "digest"], within="tree"), levels)
    upper_passes, root = grow_trees(numbered(subroots.withColumnRenamed("tree", "group"), ["group"]).withColumn("tree", F.lit("")), levels)
    above = settle(whole_witnesses(upper_passes, root.select(
        "tree", F.col("digest").alias("root"), F.array().cast(_STEPS).alias("witness")), levels).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "witness"))
    return whole_witnesses(passes, above, levels).select("row.*", "witness", "subroot", "root")


DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the manifest, half of them after their texts lost all line breaks."""
    docs = read_documents(spark, data_dir, *DOCUMENT_COLUMNS)
    columns = [F.col(c) for c in DOCUMENT_COLUMNS]
    changed = (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 2 == 0) \
        & F.contains("text", F.lit("\n"))
    altered = F.when(changed, leaf_digest([*columns[:-1], F.replace("text", F.lit("\n"))]))
    # Written once, so that no later step reads a text again.
    leaves = settle(docs.select("doc_id", "source", leaf_digest(columns).alias("leaf"), altered.alias("altered")))
    proven = build_manifest(leaves, "doc_id", "source").withColumn(
        "folded_root", fold(F.coalesce("altered", "leaf"), F.col("witness")))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("witness")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

"""Stratified splitting and minority oversampling (SMOTE).

Both are deterministic functions of the seed and the row keys, so the result
does not depend on partitioning, row order or cluster size.

Split: each class is ordered by a seeded hash of the key; the first
``round(test * n)`` rows of a class are the test set. Positions are computed
range by range (``functions.ranking``), never in one task.

SMOTE (Chawla et al., 2002): every minority row gets its k nearest other
minority rows by Euclidean distance on the unscaled features (ties by key).
The exact search cuts the feature space into cells with about equally many
rows. Each row is compared with its own cell, then only with cells whose
feature ranges come as near as its k-th neighbour so far; no other cell can hold
a nearer row. The hashed search compares rows only within random-projection
hash buckets, crowded ones hashed further; rows that find fewer than k
candidates are hashed again with wider buckets, and only those still short get
the exact search.
The deficit is shared evenly (within one) among minority rows; each copy's
neighbour and interpolation weight come from a hash of seed, key and copy
number.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from churnlens import config
from churnlens.functions.ranking import global_rank

KEY = "customer_id"


def stratified_split(df: DataFrame, test: float = config.TEST_FRACTION, seed: int = config.SEED,
                     label: str = config.LABEL_COL, key: str = KEY) -> DataFrame:
    """Add ``split`` ('train' or 'test'): exactly ``round(test * n)`` test rows per class."""
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    sizes = hashed.groupBy(label).agg(
        F.round(F.count(F.lit(1)) * F.lit(test)).cast("long").alias("_n_test"))
    ranked = global_rank(hashed, [F.asc("_h"), F.asc(key)], partition_cols=[label],
                         name="_pos")
    # One row per class: a bounded broadcast.
    out = ranked.join(F.broadcast(sizes), label, "left")
    split = F.when(F.col("_pos") <= F.col("_n_test"), F.lit("test")).otherwise(F.lit("train"))
    return out.withColumn("split", split).drop("_h", "_pos", "_n_test")


_CAND_SCHEMA = StructType([
    StructField("q_key", StringType()),
    StructField("n_key", StringType()),
    StructField("dist", DoubleType()),
    StructField("n_features", ArrayType(DoubleType())),
])


def _no_candidates() -> pd.DataFrame:
    return pd.DataFrame({c.name: pd.Series([], dtype=object) for c in _CAND_SCHEMA.fields})


def _knn_kernel(k: int, chunk: int = 256):
    """Per group: for each query row, the k nearest point rows other than itself, none beyond its ``q_reach``."""
    def run(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or points.empty:
            return _no_candidates()
        p_keys, q_keys = (side.to_numpy(dtype=object) for side in (points["p_key"], queries["q_key"]))
        p_mat, q_mat = (np.array(side.tolist(), dtype=np.float64) for side in (points["p_features"], queries["q_features"]))
        reach = queries["q_reach"].to_numpy(dtype=np.float64)
        # Numbers in key order tell rows apart and break ties.
        ranks = np.unique(np.concatenate([p_keys, q_keys]).astype(str), return_inverse=True)[1]
        p_rank, q_rank = ranks[:len(p_keys)], ranks[len(p_keys):]
        p_sq, q_sq = (p_mat ** 2).sum(axis=1), (q_mat ** 2).sum(axis=1)
        largest = p_sq[np.isfinite(p_sq)].max(initial=0.0)
        found = []
        for start in range(0, len(q_keys), chunk):
            block = slice(start, start + chunk)
            # Squared distances by a matrix product, right but for rounding, leave few rows to measure exactly.
            rough = q_sq[block, None] + p_sq[None, :] - 2.0 * (q_mat[block] @ p_mat.T)
            rough[q_rank[block, None] == p_rank[None, :]] = np.inf
            most = reach[block] ** 2
            if len(p_keys) > k:
                most = np.fmin(most, np.partition(rough, k - 1, axis=1)[:, k - 1])
            rows, cols = np.nonzero(rough <= (most + 1e-12 * (q_sq[block] + largest + most))[:, None])
            dist = np.sqrt(((q_mat[start + rows] - p_mat[cols]) ** 2).sum(axis=1))
            real = np.isfinite(dist) & (q_rank[start + rows] != p_rank[cols])
            rows, cols, dist = rows[real], cols[real], dist[real]
            order = np.lexsort((p_rank[cols], dist, rows))
            rows, cols, dist = rows[order], cols[order], dist[order]
            kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            found.append((start + rows[kept], cols[kept], dist[kept]))
        rows, cols, dist = (np.concatenate(part) for part in zip(*found))
        if not len(rows):
            return _no_candidates()
        return pd.DataFrame({"q_key": q_keys[rows], "n_key": p_keys[cols], "dist": dist, "n_features": list(p_mat[cols])})
    return run


def _top_k(cands: DataFrame, k: int) -> DataFrame:
    """Keep each query's k nearest distinct neighbours (ties by key), as a sorted array."""
    near = F.sort_array(F.collect_set(F.struct("dist", "n_key", "n_features")))
    return cands.groupBy("q_key").agg(F.slice(near, 1, k).alias("neighbours"))


def _as_candidates(best: DataFrame) -> DataFrame:
    return best.select("q_key", F.explode("neighbours").alias("n")).select(
        "q_key", F.col("n.n_key").alias("n_key"), F.col("n.dist").alias("dist"),
        F.col("n.n_features").alias("n_features"))


def _pairwise(queries: DataFrame, points: DataFrame, groups: Sequence[str], k: int,
              partitions: int | None = None) -> DataFrame:
    """Nearest candidates per group of queries and points.

    Both sides are hash-partitioned on the group keys into ``partitions``
    parts first. The distance work is compute-bound, and an explicit count
    keeps adaptive execution from merging a small input into one task; the
    cogroup then needs no further shuffle.
    """
    spark = queries.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    kernel = _knn_kernel(k)
    # Group keys must hash alike on both sides: give them one type.
    for g in groups:
        kinds = {queries.schema[g].dataType.typeName(), points.schema[g].dataType.typeName()}
        common = "double" if kinds & {"double", "float"} else "long"
        queries = queries.withColumn(g, F.col(g).cast(common))
        points = points.withColumn(g, F.col(g).cast(common))
    left = queries.repartition(n, *groups)
    right = points.repartition(n, *groups)
    return (left.groupBy(*groups).cogroup(right.groupBy(*groups))
            .applyInPandas(lambda q, p: kernel(q, p), schema=_CAND_SCHEMA))


#: Rows of the sample that places the cuts, for each cell.
SAMPLED_PER_CELL = 16


def _sampled(rows: DataFrame, n_rows: int, cells: int) -> np.ndarray:
    """Features of about ``SAMPLED_PER_CELL`` rows a cell, the same ones however the rows are partitioned."""
    share = min(1.0, SAMPLED_PER_CELL * cells / max(1, n_rows))
    picked = rows.where(_uniform(F.lit("cells"), F.col("_k")) < share).select("_f").toPandas()["_f"]
    sample = np.array(picked.tolist(), dtype=np.float64)
    return sample[np.isfinite(sample).all(axis=1)] if len(sample) else np.zeros((0, 1))


def _cut(sample: np.ndarray, cells: int):
    """Cells with about equally many rows: nested ``(feature, cut, below, above)``, numbered at the leaves from 0.

    Each cut halves the rows along their most spread feature, so cells stay compact in every feature that matters.
    """
    number = itertools.count()

    def cut(rows: np.ndarray, share: int):
        spread = rows.std(axis=0) * (np.ptp(rows, axis=0) > 0) if share > 1 and len(rows) > 1 else np.zeros(1)
        if not spread.any():
            return next(number)
        values = rows[:, i := int(spread.argmax())]
        at = np.median(values)
        if (values <= at).all():
            at = values[values < at].max()
        below = values <= at
        part = min(share - 1, max(1, round(share * below.mean())))
        return i, at, cut(rows[below], part), cut(rows[~below], share - part)
    return cut(sample, cells), next(number)


def _cell_of(tree, x: np.ndarray) -> np.ndarray:
    out = np.zeros(len(x), dtype=np.int32)

    def place(node, rows: np.ndarray) -> None:
        if isinstance(node, int):
            out[rows] = node
        elif len(rows):
            i, at, below, above = node
            low = x[rows, i] <= at
            place(below, rows[low])
            place(above, rows[~low])
    place(tree, np.arange(len(x)))
    return out


def _cells_in_reach(row: Column, reach: Column, tree, lows: np.ndarray, highs: np.ndarray) -> Column:
    """The cells whose feature ranges are at most ``reach`` away from ``row``."""
    def boxed(node):
        if isinstance(node, int):
            return lows[node], highs[node], node
        below, above = boxed(node[2]), boxed(node[3])
        return np.minimum(below[0], above[0]), np.maximum(below[1], above[1]), (below, above)
    root = boxed(tree)

    @F.pandas_udf("array<int>")
    def near(rows: pd.Series, reaches: pd.Series) -> pd.Series:
        x, most = np.array(rows.tolist(), dtype=np.float64), reaches.to_numpy(dtype=np.float64)
        found = [[] for _ in range(len(x))]

        def visit(node, some: np.ndarray) -> None:
            low, high, inner = node
            gaps = np.maximum(np.maximum(low - x[some], x[some] - high), 0.0)
            # Rounding must not hide a neighbour; a NaN bound rules nothing out.
            some = some[~(np.sqrt((gaps ** 2).sum(axis=1)) * (1 - 1e-9) > most[some])]
            if isinstance(inner, int):
                for i in some:
                    found[i].append(inner)
            elif len(some):
                visit(inner[0], some)
                visit(inner[1], some)
        if len(x):
            visit(root, np.arange(len(x)))
        return pd.Series(found)
    return near(row, reach)


def exact_neighbours(minority: DataFrame, k: int, key: str = KEY, features: str = "features",
                     block_rows: int = 1024, n_rows: int | None = None, asking: DataFrame | None = None) -> DataFrame:
    """``q_key, neighbours`` (up to k nearest other rows, nearest first) by exact search.

    With ``asking`` (a column ``_k`` of keys) only for those rows, among all.
    """
    n_rows = n_rows if n_rows is not None else minority.count()
    # Enough cells to keep every core busy.
    cores = minority.sparkSession.sparkContext.defaultParallelism
    wanted = max(1, math.ceil(n_rows / block_rows), min(cores, math.ceil(n_rows / 64)))
    rows = minority.select(F.col(key).alias("_k"), F.col(features).alias("_f"))
    tree, cells = _cut(_sampled(rows, n_rows, wanted), wanted)

    @F.pandas_udf("int")
    def cell(x: pd.Series) -> pd.Series:
        return pd.Series(_cell_of(tree, np.array(x.tolist(), dtype=np.float64)))

    # Of rows with equal features only the k + 1 first keys can be anyone's neighbours.
    alike = Window.partitionBy("_f").orderBy("_k")
    base = rows.withColumn("_c", cell("_f")).checkpoint()
    points = base.withColumn("_r", F.dense_rank().over(alike)).where(F.col("_r") <= k + 1).drop("_r").checkpoint()
    queries = base if asking is None else base.join(asking, "_k", "left_semi")

    def compared(visits: DataFrame) -> DataFrame:
        """Queries of a much visited cell are dealt over several groups, each with the cell's points."""
        slices = visits.groupBy("_c").agg(F.ceil(F.count(F.lit(1)) / (16 * block_rows)).alias("_n"))
        dealt = visits.join(slices, "_c").select(
            F.col("_c").alias("cell"), F.pmod(F.xxhash64("_k"), F.col("_n")).alias("slice"),
            F.col("_k").alias("q_key"), F.col("_f").alias("q_features"), F.col("_reach").alias("q_reach"))
        held = points.join(slices, "_c").select(
            F.col("_c").alias("cell"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("slice"),
            F.col("_k").alias("p_key"), F.col("_f").alias("p_features"))
        return _pairwise(dealt, held, ["cell", "slice"], k, partitions=max(cores * 4, cells // 8))

    best = _top_k(compared(queries.withColumn("_reach", F.lit(float("inf")))), k).checkpoint()
    if cells == 1:
        return best
    # One row per cell reaches the driver.
    width = len(points.select("_f").first()[0])
    each = [F.col("_f")[i] for i in range(width)]
    lows, highs = np.full((cells, width), np.inf), np.full((cells, width), -np.inf)
    for c, low, high in points.groupBy("_c").agg(F.array(*map(F.min, each)), F.array(*map(F.max, each))).collect():
        lows[c], highs[c] = low, high
    enough = F.size("neighbours") >= k
    reach = F.when(enough, F.element_at("neighbours", -1)["dist"]).otherwise(F.lit(float("inf")))
    visits = (queries.join(best.select(F.col("q_key").alias("_k"), reach.alias("_reach")), "_k", "left")
              .withColumn("_reach", F.coalesce("_reach", F.lit(float("inf"))))
              .select(F.col("_c").alias("_own"), "_k", "_f", "_reach",
                      F.explode(_cells_in_reach(F.col("_f"), F.col("_reach"), tree, lows, highs)).alias("_c"))
              .where("_own != _c").drop("_own").checkpoint())
    return _top_k(compared(visits).unionByName(_as_candidates(best)), k)


def _bucket_candidates(vec: DataFrame, queries_of: DataFrame | None, k: int, bucket_length: float,
                       num_tables: int, seed: int, block_rows: int, total: int) -> DataFrame:
    """Candidates of the rows in ``queries_of`` (``_k``; None: of all) among rows sharing a hash bucket.

    A crowded bucket is hashed further: cuts along random directions, others for each table, order its rows by
    place, and runs of about ``block_rows`` rows in that order are compared.
    """
    from pyspark.ml.feature import BucketedRandomProjectionLSH
    from pyspark.ml.functions import vector_to_array

    lsh = BucketedRandomProjectionLSH(inputCol="_v", outputCol="_h", bucketLength=bucket_length,
                                      numHashTables=num_tables, seed=seed).fit(vec)
    wanted = math.ceil(4 * total / block_rows)
    sample = _sampled(vec, total, wanted)
    turns = np.random.default_rng(seed).normal(size=(num_tables, sample.shape[1], sample.shape[1]))
    trees = [_cut(sample @ turn, wanted)[0] for turn in turns]

    @F.pandas_udf("array<int>")
    def places(x: pd.Series) -> pd.Series:
        rows = np.array(x.tolist(), dtype=np.float64)
        return pd.Series(list(np.stack([_cell_of(tree, rows @ turn) for tree, turn in zip(trees, turns)], axis=1)))

    hashed = (lsh.transform(vec).withColumn("_places", places("_f"))
              .select("_k", "_f", "_places", F.posexplode("_h").alias("t", "_hvec"))
              .select("_k", "_f", "t", vector_to_array("_hvec")[0].alias("hv"), F.col("_places")[F.col("t")].alias("_c")))
    bucket = Window.partitionBy("t", "hv")
    size, before = F.sum("_n").over(bucket), F.sum("_n").over(bucket.orderBy("_c")) - F.col("_n")
    runs = hashed.groupBy("t", "hv", "_c").agg(F.count(F.lit(1)).alias("_n")).select(
        "t", "hv", "_c", F.floor(before * F.ceil(size / block_rows) / size).alias("run"),
        # Cuts can't part equal rows; any share of them holds enough that are as near.
        F.ceil(F.col("_n") / block_rows).alias("_parts"))
    blocked = hashed.join(runs, ["t", "hv", "_c"]).withColumn("part", F.pmod(F.xxhash64("_k"), F.col("_parts")))
    groups = ["t", "hv", "run", "part"]
    asking = blocked if queries_of is None else blocked.join(queries_of.select("_k"), "_k", "left_semi")
    queries = asking.select(*groups, F.col("_k").alias("q_key"), F.col("_f").alias("q_features"),
                            F.lit(float("inf")).alias("q_reach"))
    points = blocked if queries_of is None else blocked.join(asking.select(*groups).distinct(), groups, "left_semi")
    return _pairwise(queries, points.select(*groups, F.col("_k").alias("p_key"), F.col("_f").alias("p_features")), groups, k)


def lsh_neighbours(minority: DataFrame, k: int, key: str = KEY, features: str = "features",
                   bucket_length: float | None = None, num_tables: int = 4, seed: int = config.SEED,
                   block_rows: int = 2048, rounds: int = 4) -> DataFrame:
    """Approximate neighbours among rows sharing a random-projection hash bucket.

    Buckets larger than ``block_rows`` are hashed further, so the work grows
    with the rows and not with their square. Rows that find fewer
    than ``k`` candidates are hashed again with buckets twice as wide, up to
    ``rounds`` times; the few still short after that get the exact search
    over all minority rows.
    """
    from pyspark.ml.functions import array_to_vector

    total = minority.count()
    need = min(k, total - 1)
    vec = minority.select(F.col(key).alias("_k"), F.col(features).alias("_f"),
                          array_to_vector(F.col(features)).alias("_v"))
    if bucket_length is None:
        spread = vec.select(F.sqrt(F.aggregate(F.col("_f"), F.lit(0.0),
                                               lambda acc, x: acc + x * x)).alias("_norm")) \
            .agg(F.stddev_pop("_norm")).first()[0] or 1.0
        bucket_length = max(float(spread), 1e-6)

    best = short = None
    for step in range(max(1, rounds)):
        found = _bucket_candidates(vec, short, k, bucket_length * (2 ** step), num_tables,
                                   seed + step, block_rows, total)
        merged = found if best is None else found.unionByName(_as_candidates(best))
        # Each round's result is written to the checkpoint folder, so the next
        # round starts from it instead of recomputing every earlier round.
        best = _top_k(merged, k).checkpoint()
        short = (vec.select("_k")
                 .join(best.where(F.size("neighbours") >= need)
                       .select(F.col("q_key").alias("_k")), "_k", "left_anti"))
        if short.limit(1).count() == 0:
            return best
    # Exact search for the rows still short, among every minority row.
    exact = exact_neighbours(minority, k, key, features, n_rows=total, asking=short)
    done = best.join(short.select(F.col("_k").alias("q_key")), "q_key", "left_anti")
    return done.unionByName(exact)


def _uniform(*parts) -> F.Column:
    """A deterministic value in [0, 1) from a hash of the parts."""
    return (F.pmod(F.xxhash64(*parts), F.lit(1 << 53)).cast("double") / float(1 << 53))


COPY_CHUNK = 4096


def smote(train: DataFrame, k: int = config.SMOTE_K, seed: int = config.SEED,
          label: str = config.LABEL_COL, key: str = KEY, features: str = "features",
          approximate: bool = False, **lsh_options) -> DataFrame:
    """Grow the minority class to the majority's size with interpolated synthetic rows.

    Output: ``customer_id`` (NULL for synthetic rows), the label, ``synthetic``
    and ``features``. Original rows are kept unchanged. Only the rows given
    are used, so pass the training part of a split. Neighbours are exact at
    every size unless ``approximate`` asks for hashed candidates.
    """
    base = train.select(F.col(key).cast("string").alias(key), F.col(label).cast("int").alias(label),
                        F.col(features).cast("array<double>").alias(features))
    counts = {r[label]: r["n"] for r in base.groupBy(label).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    originals = base.withColumn("synthetic", F.lit(False)).select(key, label, "synthetic",
                                                                  features)
    if len(counts) < 2 or len(set(counts.values())) == 1:
        return originals
    minority_label = min(counts, key=lambda c: (counts[c], c))
    n_min, n_max = counts[minority_label], max(counts.values())
    deficit = n_max - n_min
    k_eff = max(0, min(k, n_min - 1))
    minority = base.where(F.col(label) == minority_label)

    if k_eff > 0:
        neighbours = (lsh_neighbours(minority, k_eff, key, features, **lsh_options) if approximate
                      else exact_neighbours(minority, k_eff, key, features, n_rows=n_min))
    else:
        neighbours = minority.select(F.col(key).alias("q_key"),
                                     F.array().cast("array<struct<dist:double,n_key:string,"
                                                    "n_features:array<double>>>")
                                     .alias("neighbours"))

    # Share the deficit: every row makes deficit // n copies, the first
    # deficit % n rows in seeded hash order one more.
    share, extra = divmod(deficit, n_min)
    ranked = global_rank(minority.withColumn("_h", F.xxhash64(F.lit(seed), F.lit("share"),
                                                              F.col(key))),
                         [F.asc("_h"), F.asc(key)], name="_pos")
    copies = ranked.withColumn("_copies", F.lit(share) + F.when(F.col("_pos") <= extra, 1)
                               .otherwise(0)).where(F.col("_copies") > 0)
    with_nb = copies.join(neighbours.withColumnRenamed("q_key", key), key, "left")
    most = share + (1 if extra else 0)
    if most <= COPY_CHUNK:
        rows = with_nb.select(key, features, "neighbours",
                              F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_copy"))
    else:
        # A row owing very many copies makes them in chunks spread over tasks.
        chunks = with_nb.select(
            key, features, "neighbours", "_copies",
            F.explode(F.sequence(F.lit(0), ((F.col("_copies") - 1) / COPY_CHUNK).cast("int")))
            .alias("_chunk"))
        n_chunks = max(1, math.ceil(most / COPY_CHUNK)) * n_min
        spread = chunks.repartition(min(n_chunks, 4 * train.sparkSession.sparkContext
                                        .defaultParallelism + n_chunks // COPY_CHUNK))
        first = F.col("_chunk") * COPY_CHUNK
        last = F.least(first + COPY_CHUNK, F.col("_copies")) - 1
        rows = spread.select(key, features, "neighbours",
                             F.explode(F.sequence(first, last)).alias("_copy"))
    n_nb = F.size(F.coalesce("neighbours", F.array()))
    pick = F.pmod(F.xxhash64(F.lit(seed), F.lit("neighbour"), F.col(key), F.col("_copy")),
                  F.greatest(n_nb, F.lit(1)).cast("long")).cast("int")
    partner = F.when(n_nb > 0, F.element_at("neighbours", pick + 1)["n_features"]) \
        .otherwise(F.col(features))
    u = _uniform(F.lit(seed), F.lit("gap"), F.col(key), F.col("_copy"))
    synthetic = (rows.withColumn("_y", partner).withColumn("_u", u)
                 .select(F.lit(None).cast("string").alias(key),
                         F.lit(minority_label).cast("int").alias(label),
                         F.lit(True).alias("synthetic"),
                         F.zip_with(features, "_y", lambda a, b: a + F.col("_u") * (b - a))
                         .alias(features)))
    return originals.unionByName(synthetic)


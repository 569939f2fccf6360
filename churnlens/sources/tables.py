"""Loading raw sources into stored tables, scanning them, and naming relations.

``load_raw_tables`` replaces each table's files in one overwrite per table
and counts the rows written from the Parquet footers. A rerun after a stop
overwrites again, so a table never holds a partial or a doubled load once
the job has finished.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnlens import config
from churnlens.schemas import RAW_SCHEMAS
from churnlens.sources.raw import read_csv, read_raw

# Only these sources carry free text that may hold quoted line breaks.
MULTILINE_TABLES = {"raw_order_reviews"}


def read_source(spark: SparkSession, source_dir: str, name: str,
                file_format: str = "parquet",
                manifest: Mapping[str, str] | None = None, multiline: bool | None = None) -> DataFrame:
    """One raw source with its declared schema: ``<name>.parquet``, or its CSV export.

    ``manifest`` maps export file names to table names when the CSV files
    are not simply called ``<name>.csv``.
    """
    if file_format == "parquet":
        return read_raw(spark, source_dir, name)
    files = [f for f, t in (manifest or {}).items() if t == name]
    path = os.path.join(source_dir, files[0] if files else f"{name}.csv")
    return read_csv(spark, path, RAW_SCHEMAS[name], multiline=name in MULTILINE_TABLES if multiline is None else multiline)


def _register(spark: SparkSession, name: str, path: str) -> None:
    """Point the catalog table ``name`` at ``path`` (creating it as an external table).

    An existing external table is moved to the new location; any other
    object of that name is left alone and reported.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} exists as a {kind.lower()} table; not replacing it")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")


def load_raw_tables(spark: SparkSession, source_dir: str, target_root: str,
                    names: Iterable[str] = config.RAW_TABLES,
                    file_format: str = "parquet",
                    manifest: Mapping[str, str] | None = None, parallel: int = 4,
                    multiline: bool | None = None) -> DataFrame:
    """Load every source into a table of the same name, replacing old contents.

    Tables are Parquet folders under ``target_root``, registered in the
    session catalog. Returns ``table_name, row_count`` (rows written).
    """
    names = list(names)
    paths = {name: f"{target_root.rstrip('/')}/{name}" for name in names}

    def load(name: str) -> int:
        df = read_source(spark, source_dir, name, file_format, manifest, multiline)
        df.write.mode("overwrite").parquet(paths[name])
        # Counting the written Parquet files reads only their footers.
        return spark.read.parquet(paths[name]).count()

    # Tables load as concurrent jobs: a small table never leaves the cluster idle
    # while it waits for a large one.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
        rows = dict(zip(names, pool.map(load, names)))
    for name in names:
        _register(spark, name, paths[name])
    return spark.createDataFrame([(n, rows[n]) for n in names],
                                 "table_name string, row_count bigint")


def control_totals(df: DataFrame) -> DataFrame:
    """One row that tells whether two copies of a table hold the same: ``row_count``, ``filled_values``
    (neither NULL nor empty text) and ``text_characters`` (code points in all text fields)."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    others = [f.name for f in df.schema.fields if f.name not in texts]
    filled = [F.count(name) for name in others] + [F.count_if(F.length(name) > 0) for name in texts]
    characters = [F.coalesce(F.sum(F.length(name).cast("long")), F.lit(0)) for name in texts]
    return df.agg(F.count(F.lit(1)).alias("row_count"), reduce(add, filled).cast("long").alias("filled_values"),
                  reduce(add, characters, F.lit(0)).cast("long").alias("text_characters"))


def load_csv_exports(spark: SparkSession, source_dir: str, target_root: str,
                     names: Iterable[str] = config.RAW_TABLES) -> DataFrame:
    """Load headed CSV exports (``<name>.csv``, a file or a folder of parts) into typed tables.

    Columns are matched by header name. Any text may hold line breaks, so a part is read by
    one task: exports should come in many parts. Returns the control totals of each table,
    counted from what was stored.
    """
    names = list(names)
    load_raw_tables(spark, source_dir, target_root, names, "csv", multiline=True)
    totals = [control_totals(spark.table(name)).select(F.lit(name).alias("table_name"), "*") for name in names]
    return reduce(DataFrame.unionByName, totals)


def read_table(spark: SparkSession, name: str, url: str | None = None,
               partition_column: str | None = None, num_partitions: int = 1) -> DataFrame:
    """Scan a whole stored table by name (file splits are read in parallel), or a
    database table over JDBC, optionally as parallel ranges of a numeric column."""
    if url is None:
        return spark.table(name)
    from churnlens.sources.jdbc import read_jdbc
    return read_jdbc(spark, url, name, partition_column, num_partitions)


def register_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Register each relation as a temporary view and report the rows each name returns.

    The counts are one job: a union of per-view aggregates, each a scan by name.
    """
    spark = None
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        spark = df.sparkSession
    parts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("view_name"), "row_count") for name in views]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

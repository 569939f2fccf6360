"""Reading the corpus tables and cutting lineage in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from churnlens.session import checkpoint_root


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``, with only ``columns`` when any are named."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select(*columns) if columns else docs


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000, size: str = "4m") -> Iterator[None]:
    """Hand Python workers small Arrow batches in jobs that start in this block.

    For steps whose memory follows the batch and that gain nothing from larger ones.
    """
    wanted = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows),
              "spark.sql.execution.arrow.maxBytesPerBatch": size}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the written table.

    Later steps neither recompute it nor depend on any executor's disk, and
    see its real size when they choose a join. The table goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/churnlens/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)

"""Reuse of outputs that earlier jobs wrote to the shared folder.

A folder counts as written only when Spark's job commit left its
``_SUCCESS`` marker; a folder from a job that stopped midway is treated as
absent, so the caller writes it again (in overwrite mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def committed(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def read_committed(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet output at ``path`` if a job finished writing it, else None."""
    return spark.read.parquet(path) if committed(spark, path) else None

"""Readers for the raw marketplace sources.

Parquet sources are read as stored and then projected onto the declared
schema by column name, so extra columns are dropped and a column stored with
a compatible type (for example a timestamp with zone, or an integer zip
prefix) is cast. Only the columns a job selects are read from disk: the
projection reaches the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlens.schemas import RAW_SCHEMAS


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[source].dataType == field.dataType:
            cols.append(F.col(source).alias(field.name))
        else:
            cols.append(F.col(source).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def raw_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw source from ``<data_dir>/<name>.parquet`` with its declared schema."""
    df = spark.read.parquet(raw_path(data_dir, name))
    return conform(df, RAW_SCHEMAS[name])


def read_raw_tables(spark: SparkSession, data_dir: str,
                    names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Read several raw sources at once (lazily; nothing is scanned yet)."""
    names = list(names) if names is not None else list(RAW_SCHEMAS)
    return {name: read_raw(spark, data_dir, name) for name in names}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             null_value: str | None = None, multiline: bool = True) -> DataFrame:
    """Read a headed, double-quoted CSV export.

    With a schema, columns are matched to the header by name rather than by
    position. ``multiLine`` keeps quoted fields with line breaks whole; such
    files cannot be split between tasks, so set ``multiline=False`` for exports
    known to hold no free text. Without a schema, types are inferred.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", multiline).option("mode", "FAILFAST")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    # Read every column as text by header name, then cast: this matches by name
    # and keeps text exactly as written.
    header = reader.option("inferSchema", False).csv(path)
    return conform(header, schema)

"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import shared_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a folder, not made yet, under the session's shared checkpoint folder."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as Parquet to a new shared folder and read back.

    This cuts the lineage, survives lost executors, and gives the next join
    a table of known size whose skewed partitions Spark can split.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

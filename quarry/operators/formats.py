"""Which formats the text columns of a table hold, before any rule is written for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_format(value: str | Column) -> Column:
    """The value with every letter as 'a' and every digit as '9' (Unicode's); all else stays, NULL too."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}", "a"), r"\p{Nd}", "9")


def format_profile(rows: DataFrame, table_name: str) -> DataFrame:
    """Per text column and format: row_count, distinct_values, and the smallest value as example.

    Rows are counted per value first, which tasks combine before the shuffle, so a format that most
    rows share reaches its final group as one row per value. NULLs are a format of their own.
    """
    columns = [name for name, kind in rows.dtypes if kind == "string"]
    cells = rows.select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").alias("value")) for name in columns]))
    )
    values = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = values.groupBy("column_name", value_format("value").alias("value_format")).agg(
        F.sum("n").alias("row_count"), F.count("value").alias("distinct_values"), F.min("value").alias("example")
    )
    return profile.select(F.lit(table_name).alias("table_name"), *profile.columns)

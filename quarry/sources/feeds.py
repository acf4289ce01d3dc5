"""Layouts of the delivered feeds and readers for the tables that hold them.

Raw feed columns are always text: nothing is parsed, trimmed or checked when
a file is read. Each delivered row knows the file it came in (source_file);
inbound_files records when each file landed, which stands for its ingest time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the older customer layout, in file order.
CUSTOMER_COLUMNS = [
    "cust_id",
    "event_type",
    "event_ts",
    "first_name",
    "last_name",
    "email",
    "phone",
    "addr_city",
    "addr_state",
    "addr_postal",
]
# The newer customer layout adds this column after the older ones.
CUSTOMER_V2_EXTRA = ["loyalty_tier"]
CUSTOMER_V2_COLUMNS = CUSTOMER_COLUMNS + CUSTOMER_V2_EXTRA

# Columns of the contact-preference layout, in file order.
COMM_COLUMNS = ["cust_id", "event_type", "event_ts", "reach_via"]

# Attributes of a customer version (everything but id, type and time).
CUSTOMER_ATTRIBUTES = [
    "first_name",
    "last_name",
    "email",
    "phone",
    "addr_city",
    "addr_state",
    "addr_postal",
]


def text_schema(columns: list[str]) -> T.StructType:
    """All-text, all-nullable schema of a feed layout."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


CUSTOMER_SCHEMA = text_schema(CUSTOMER_COLUMNS)
CUSTOMER_V2_SCHEMA = text_schema(CUSTOMER_V2_COLUMNS)
COMM_SCHEMA = text_schema(COMM_COLUMNS)


@dataclass(frozen=True)
class FeedTables:
    """Parquet copies of the delivered feeds, one table per feed, under one folder.

    Each feed table holds the rows of every delivered file of that feed with
    the file's base name in source_file, exactly as the CSV reader produced
    them. `root` is where `<name>.parquet` lives.
    """

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def inbound_files(self) -> DataFrame:
        return self.table("inbound_files")

    def customer(self) -> DataFrame:
        return self.table("cust_feed")

    def customer_v2(self) -> DataFrame:
        return self.table("cust_feed_v2")

    def comm(self) -> DataFrame:
        return self.table("comm_feed")

    def book_lines(self) -> DataFrame:
        return self.table("book_lines")

    def documents(self) -> DataFrame:
        return self.table("documents")

"""Jobs of the customer flow that read and write tables: bronze, silver, quarantine, dimension.

Every job is idempotent so that a rerun after a failure or with no new files
changes nothing:

* bronze appends only rows of files whose name the table does not hold yet;
* silver, quarantine and the dimension are rebuilt from their inputs and
  replace the old table as a whole;
* the comm job reads the silver customer table, so it runs after the
  customer job has replaced it.

Bronze and customer rows go straight from one table to the next: keeping them
in memory or on local disk in between costs more than to read the table and
apply the rules a second time for the few rows in quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parsing import parse_int32
from quarry.operators import customer as cu
from quarry.operators import scd2
from quarry.sources.feeds import COMM_COLUMNS, CUSTOMER_V2_COLUMNS, FeedTables
from quarry.sources.tables import TableStore, fresh_root, materialised

BRONZE_CUSTOMER = "bronze_customer"
BRONZE_COMM = "bronze_comm"
SILVER_CUSTOMER = "silver_customer"
QUARANTINE_CUSTOMER = "quarantine_customer"
SILVER_COMM = "silver_comm"
QUARANTINE_COMM = "quarantine_comm"
DIMENSION = "customer_dim"
ERASED = "erased_customers"


def bronze_schema(feed_columns: list[str]) -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in feed_columns]
    fields += [T.StructField("ingest_ts", T.TimestampType(), True), T.StructField("source_file", T.StringType(), True)]
    return T.StructType(fields)


BRONZE_CUSTOMER_SCHEMA = bronze_schema(CUSTOMER_V2_COLUMNS)
BRONZE_COMM_SCHEMA = bronze_schema(COMM_COLUMNS)


def new_files_only(rows: DataFrame, store: TableStore, table: str) -> DataFrame:
    """Rows whose source_file the table does not hold yet (the table holds files whole)."""
    if not store.exists(table):
        return rows
    known = store.read(table).select("source_file").distinct()
    return rows.join(known, "source_file", "left_anti")


def without_erased(rows: DataFrame, store: TableStore) -> DataFrame:
    """Bronze `rows` without those of customers who were erased; rows whose id cannot be read stay."""
    if not store.exists(ERASED):
        return rows
    erased = store.read(ERASED).select(F.col("cust_id").alias("erased_id"))
    return rows.join(erased, parse_int32("cust_id") == F.col("erased_id"), "left_anti")


def _load_new_files(store: TableStore, table: str, rows: DataFrame) -> int:
    """Append the rows of files that the table does not hold yet, counted while they are written."""
    fresh = without_erased(new_files_only(rows, store, table), store)
    if fresh.select("source_file").isEmpty():
        return 0
    written = Observation()
    store.append(table, fresh.observe(written, F.count(F.lit(1)).alias("rows")))
    return written.get["rows"]


def load_bronze_customer(store: TableStore, feeds: FeedTables) -> int:
    """Append the customer rows (both layouts) of files not loaded yet; return rows appended."""
    store.create_if_absent(BRONZE_CUSTOMER, BRONZE_CUSTOMER_SCHEMA)
    rows = cu.bronze_customer_rows(feeds.customer(), feeds.customer_v2(), feeds.inbound_files())
    return _load_new_files(store, BRONZE_CUSTOMER, rows)


def load_bronze_comm(store: TableStore, feeds: FeedTables) -> int:
    store.create_if_absent(BRONZE_COMM, BRONZE_COMM_SCHEMA)
    return _load_new_files(store, BRONZE_COMM, cu.bronze_comm_rows(feeds.comm(), feeds.inbound_files()))


def build_silver_customer(store: TableStore) -> None:
    """Replace silver customer and the customer quarantine from the bronze table."""
    tagged = cu.tag_customer(cu.normalize_customer(store.read(BRONZE_CUSTOMER)))
    store.replace(SILVER_CUSTOMER, cu.silver_customer(tagged))
    store.replace(QUARANTINE_CUSTOMER, cu.quarantine_customer(tagged))


def build_silver_comm(store: TableStore) -> None:
    """Replace silver comm and the comm quarantine; needs the finished silver customer table."""
    parents = cu.parent_keys(store.read(SILVER_CUSTOMER))
    classified = materialised(cu.classify_comm(cu.tag_comm(store.read(BRONZE_COMM)), parents))
    store.replace(SILVER_COMM, cu.silver_comm(classified))
    store.replace(QUARANTINE_COMM, cu.quarantine_comm(classified))


def build_dimension(store: TableStore, partitions: int | None = None) -> None:
    """Rebuild the Type 2 dimension from all silver events and replace the table."""
    store.replace(DIMENSION, scd2.build_dimension(store.read(SILVER_CUSTOMER), partitions))


def refresh_all(store: TableStore, feeds: FeedTables) -> DataFrame:
    """Run the whole customer flow over all delivered files and return the dimension."""
    load_bronze_customer(store, feeds)
    load_bronze_comm(store, feeds)
    build_silver_customer(store)
    build_silver_comm(store)
    build_dimension(store)
    return store.read(DIMENSION)


@dataclass(frozen=True)
class FeedBalance:
    feed: str
    bronze_rows: int
    silver_rows: int
    quarantine_rows: int

    @property
    def balanced(self) -> bool:
        return self.bronze_rows == self.silver_rows + self.quarantine_rows


class UnbalancedFeed(RuntimeError):
    pass


def reconciliation(store: TableStore) -> DataFrame:
    """Per feed: bronze, silver and quarantine row counts and whether they balance.

    The counts are aggregates computed by Spark; only the two result rows
    reach the driver. Raises UnbalancedFeed when a feed does not balance.
    """
    spark = store.spark

    def rows(name: str) -> DataFrame:
        return store.read(name).agg(F.count(F.lit(1)).alias("n")) if store.exists(name) else spark.range(1).select(
            F.lit(0).cast("bigint").alias("n")
        )

    parts = []
    for feed, b, s, q in (
        ("customer", BRONZE_CUSTOMER, SILVER_CUSTOMER, QUARANTINE_CUSTOMER),
        ("comm", BRONZE_COMM, SILVER_COMM, QUARANTINE_COMM),
    ):
        parts.append(
            rows(b).select(F.lit(feed).alias("feed"), F.col("n").alias("bronze_rows"))
            .crossJoin(rows(s).select(F.col("n").alias("silver_rows")))
            .crossJoin(rows(q).select(F.col("n").alias("quarantine_rows")))
        )
    out = parts[0].unionByName(parts[1]).withColumn(
        "balanced", F.col("bronze_rows") == F.col("silver_rows") + F.col("quarantine_rows")
    )
    checked = [FeedBalance(r.feed, r.bronze_rows, r.silver_rows, r.quarantine_rows) for r in out.collect()]
    bad = [c.feed for c in checked if not c.balanced]
    if bad:
        raise UnbalancedFeed(f"bronze rows differ from silver plus quarantine for: {', '.join(bad)}")
    return spark.createDataFrame(
        [(c.feed, c.bronze_rows, c.silver_rows, c.quarantine_rows, c.balanced) for c in checked],
        "feed string, bronze_rows bigint, silver_rows bigint, quarantine_rows bigint, balanced boolean",
    )


class DimensionBreach(RuntimeError):
    pass


def check_dimension(dimension: DataFrame) -> DataFrame:
    """Return the integrity breaches of the dimension, none; raise DimensionBreach when there is any.

    All breaches are then in the table that the error names.
    """
    path = fresh_root(dimension.sparkSession, "dimension_breaches")
    scd2.integrity_breaches(dimension).write.parquet(path)
    breaches = dimension.sparkSession.read.parquet(path)
    if found := breaches.count():
        raise DimensionBreach(f"{found} breaches of the dimension's integrity, listed in {path}")
    return breaches

"""The customer flow's tables under names in the session catalog, for use from SQL.

Each name is a view on the files of the table's newest version. Publishing again after a refresh
moves the name to the new version in one step; a query that is running keeps its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import customer_flow as flow
from quarry.sources.tables import TableStore

PUBLISHED = {
    "bronze_cust": flow.BRONZE_CUSTOMER,
    "bronze_comm": flow.BRONZE_COMM,
    "silver_cust": flow.SILVER_CUSTOMER,
    "silver_comm": flow.SILVER_COMM,
    "quarantine_cust": flow.QUARANTINE_CUSTOMER,
    "quarantine_comm": flow.QUARANTINE_COMM,
    "dim_customer_scd": flow.DIMENSION,
}


def publish(store: TableStore, database: str = "default") -> None:
    """Make every table of the customer flow readable as `database`.<name>, from any session of the catalog."""
    for name, table in PUBLISHED.items():
        columns = store.schema(table).names
        parts = []
        for folder in store.current_folders(table):
            held = store.spark.read.parquet(folder).columns
            chosen = ", ".join(f"`{c}`" if c in held else f"NULL AS `{c}`" for c in columns)
            parts.append(f"SELECT {chosen} FROM parquet.`{folder}`")
        store.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {' UNION ALL '.join(parts)}")


def overview(spark: SparkSession, database: str = "default") -> DataFrame:
    """table_name, row_count, customers, files and last_ingest of each published table."""
    counts = [
        f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT cust_id) AS customers,
            count(DISTINCT source_file) AS files, max(ingest_ts) AS last_ingest FROM `{database}`.`{name}`"""
        for name in PUBLISHED
    ]
    return spark.sql(" UNION ALL ".join(counts))
